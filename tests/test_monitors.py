"""Monitoring streams: whole-table results, and restarts over files that land in any order."""

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import activity
from tallyframe.session import fresh_location, read_table
from tallyframe.streaming import monitors
from tallyframe.tables.versioned import VersionedTable
from tests.conftest import assert_same_rows, duck_rows

JOBS = [
    (monitors.user_visits_job, activity.USER_VISITS_SQL),
    (monitors.click_purchases_job, monitors.CLICK_PURCHASES_SQL),
    (monitors.overdue_orders_job, monitors.OVERDUE_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_whole_table_streams(request, spark, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def visits(events, location, checkpoint):
    return monitors.start_visits(events, location, checkpoint)


def click_purchases(events, location, checkpoint):
    pairs = monitors.purchases_after_clicks(events, events, late="60 days")
    return monitors.start_click_purchases(pairs, location, checkpoint)


def test_events_in_order_leave_old_visits_alone(spark):
    table = VersionedTable.create(spark, fresh_location(spark, "test", "visits"), monitors.VISITS)
    for day in (1, 2, 3):
        event = spark.sql(f"SELECT 1L AS user_id, timestamp_ntz'2024-01-0{day} 08:00:00' AS ts, 'view' AS event_type")
        monitors.add_visits(table, event, {"batch": str(day)})
    folders = table._latest().folders
    assert len(folders) == 3 and table.read().count() == 3
    late = spark.sql("SELECT 1L AS user_id, timestamp_ntz'2024-01-02 08:30:00' AS ts, 'purchase' AS event_type")
    monitors.add_visits(table, late, {"batch": "4"})
    assert len(set(folders) & set(table._latest().folders)) == 2
    assert sorted((r.visit_start.day, r.events, r.purchases) for r in table.read().collect()) == [(1, 1, 0), (2, 2, 1), (3, 1, 0)]
