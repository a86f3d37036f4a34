"""Revenue forecasts: what was sold equals SQL, and forecasts beat last year's months."""

import datetime as dt

import pytest

from tallyframe.plans import forecasts
from tests.conftest import duck_rows


def months_before(month: str, count: int) -> str:
    number = int(month[:4]) * 12 + int(month[5:]) - 1 - count
    return f"{number // 12}-{number % 12 + 1:02}"


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_forecast_beats_last_year(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    sold = {(category, month): revenue for category, month, revenue in duck_rows(folder, forecasts.MONTHLY_REVENUE_SQL)}
    last = max(month for _, month in sold)
    got = {(row[0], row[1]): row[2:] for row in forecasts.sales_forecast_job(spark, folder).collect()}
    assert got.keys() == {(category, months_before(last, back)) for category, _ in sold for back in range(6)}
    assert all(revenue == pytest.approx(sold.get(key, 0)) for key, (revenue, _) in got.items())
    error = sum(abs(forecast - revenue) for revenue, forecast in got.values())
    last_year = sum(abs(sold.get((c, months_before(m, 12)), 0) - revenue) for (c, m), (revenue, _) in got.items())
    assert error <= 0.9 * last_year


def monthly(spark, rows):
    return spark.createDataFrame(rows, "product_category_name string, month date, revenue double")


def test_season_is_kept_and_last_months_are_not_seen(spark):
    # made up: December sells three times as much; the last six months sell nothing like the months before
    rows = [
        (category, dt.date(year, month, 1), 1e6 if (year, month) >= (2023, 8) else size * (3 if month == 12 else 1))
        for year in (2021, 2022, 2023) for month in range(1, 13)
        if (2021, 8) <= (year, month) for category, size in (("a", 10.0), (None, 20.0))
    ]
    rows = [row for row in rows if row[1] <= dt.date(2023, 12, 1)] + [("a", dt.date(2024, 1, 1), 1.0)]
    got = {(r[0], r[1]): r[3] for r in forecasts.sales_forecast(monthly(spark, rows)).collect()}
    assert len(got) == 12 and got["a", "2023-12"] == pytest.approx(30) and got[None, "2023-11"] == pytest.approx(20)


def test_short_or_no_history(spark):
    assert forecasts.sales_forecast(monthly(spark, [])).count() == 0
    one = forecasts.sales_forecast(monthly(spark, [("a", dt.date(2024, 3, 1), 5.0)])).collect()
    assert sorted((r.year_month, r.revenue, r.forecast) for r in one) == [
        (month, 5.0 * (month == "2024-03"), 0.0) for month in ("2023-10", "2023-11", "2023-12", "2024-01", "2024-02", "2024-03")
    ]
