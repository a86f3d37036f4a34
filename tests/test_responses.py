"""Reply flattening against a brute-force model built with Python's json module."""

import json
import re

import pytest

from tallyframe.plans import responses
from tallyframe.session import read_table
from tests.conftest import assert_same_rows

PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def _num(x, kind):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return int(x) if kind == "bigint" else float(x)


def _revenue(x):
    if isinstance(x, str) and PLAIN.match(x.strip()):
        return float(x)
    return _num(x, "double")


def _model(spark, folder):
    seen, accepted, report = set(), [], []
    for r in read_table(spark, folder, "api_responses").collect():
        if r.response_id in seen:
            continue
        seen.add(r.response_id)
        body = None
        if r.status_code == 200 and r.body is not None and r.body.lstrip().startswith("{"):
            try:
                body = json.loads(r.body)
            except ValueError:
                body = None
        if body is not None and not isinstance(body, dict):
            body = None
        outcome = "bad_status" if r.status_code != 200 else ("accepted" if body is not None else "bad_body")
        stats = body.get("summaryStats") if body else None
        raw = body.get("rawData") if body else None
        report.append((r.response_id, r.status_code, outcome,
                       len(stats) if isinstance(stats, dict) else 0, len(raw) if isinstance(raw, list) else 0))
        if body is not None:
            accepted.append((r.response_id, body))
    return accepted, report


def _measures(e):
    e = e if isinstance(e, dict) else {}
    return (_num(e.get("orders"), "bigint"), _num(e.get("revenue"), "double"), _num(e.get("returns"), "bigint"))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_flattening_matches_model(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    accepted, report = _model(spark, folder)
    summary = [
        (rid, k, *_measures(e)) for rid, b in accepted
        if isinstance(b.get("summaryStats"), dict) for k, e in b["summaryStats"].items()
    ]
    assert_same_rows(responses.summary_rows_job(spark, folder), summary)
    picks = []
    for rid, b in accepted:
        stats = b.get("summaryStats") if isinstance(b.get("summaryStats"), dict) else {}
        picks += [(rid, "Global", *_measures(stats.get("global"))), (rid, "China", *_measures(stats.get("china")))]
    assert_same_rows(responses.region_pick_job(spark, folder), picks)
    raw = []
    for rid, b in accepted:
        if isinstance(b.get("rawData"), list):
            for pos, e in enumerate(b["rawData"]):
                e = e if isinstance(e, dict) else {}
                c = e.get("country")
                raw.append((rid, pos, c if isinstance(c, str) or c is None else json.dumps(c),
                            _num(e.get("orders"), "bigint"), _revenue(e.get("revenue")), _num(e.get("returns"), "bigint")))
    assert_same_rows(responses.raw_rows_job(spark, folder), raw)
    assert_same_rows(responses.ingest_job(spark, folder), report)
    db = spark.catalog.currentDatabase()
    assert spark.table(f"{db}.api_country_rows").count() == len(raw)
    assert spark.table(f"{db}.api_quarantine").count() == sum(1 for r in report if r[2] != "accepted")
    split = [(rid, status, status == 200) for rid, status, *_ in report]
    assert_same_rows(responses.status_split_job(spark, folder), split)


def test_array_bodies(spark):
    # made-up replies for the test: one array body, one empty array, one truncated body
    replies = spark.createDataFrame(
        [(1, '[{"country": "A", "orders": 3, "revenue": "2.5"}, {"country": "B", "revenue": "x"}]'),
         (2, "[]"), (3, '[{"country": "C"')],
        "response_id bigint, body string",
    )
    got = responses.array_body_rows(replies)
    assert_same_rows(got, [(1, 0, "A", 3, 2.5, None), (1, 1, "B", None, None, None)])


def test_bodies_with_trailing_text_or_repeated_keys(spark):
    """Made-up bodies: only whole JSON objects count, and an object may repeat a key."""
    good = ['{"a": 1}', ' {"a": 1, "a": 2} ', '{"summaryStats": {"x": {"orders": 3}}}']
    bad = ['{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1}]', '{"a": 1}, 2', "[1]", "5", "", None, '{"a"', '{"a": 1}}']
    rows = [(i, 200, body) for i, body in enumerate(good + bad)] + [(99, 503, "busy"), (99, 503, "busy")]
    replies = spark.createDataFrame(rows, "response_id long, status_code int, body string")
    assert {r.response_id for r in responses.accepted(replies).collect()} == set(range(len(good)))
    assert [tuple(r) for r in responses.rejected(replies).collect()] == [(99, 503)]


def test_rejected_replies_are_delivered_separately(spark, sf0001):
    split = responses.status_split_job(spark, sf0001).collect()
    stored = spark.table("api_rejected").collect()
    assert sorted(map(tuple, stored)) == sorted((r.response_id, r.status_code) for r in split if not r.accepted)


def test_region_daily(spark):
    # made-up replies: the later one of a day counts, and days without a report are skipped
    rows = [
        (1, "2024-05-01 08:00:00", 200, '{"summaryStats": {"north": {"orders": 5, "revenue": 1.5}, "South": {"orders": 1}}}'),
        (2, "2024-05-01 09:00:00", 200, '{"summaryStats": {"north": {"orders": 7, "revenue": "x"}}}'),
        (2, "2024-05-01 09:00:00", 200, '{"summaryStats": {"north": {"orders": 7, "revenue": "x"}}}'),
        (3, "2024-05-04 09:00:00", 200, '{"summaryStats": {"north": {"orders": 4}}}'),
        (4, "2024-05-05 09:00:00", 200, '{"summaryStats": {"north": 3}}'),
        (5, "2024-05-06 09:00:00", 500, '{"summaryStats": {"north": {"orders": 9}}}'),
        (6, "2024-05-07 09:00:00", 200, '{"summaryStats": [1]}'),
    ]
    replies = spark.createDataFrame(rows, "response_id long, at string, status_code int, body string").selectExpr(
        "response_id", "CAST(at AS timestamp_ntz) AS requested_at", "status_code", "body"
    )
    got = {(r.region, str(r.day)): (r.orders, r.revenue, r.orders_change) for r in responses.region_daily(replies).collect()}
    assert got == {
        ("South", "2024-05-01"): (1, None, None),
        ("north", "2024-05-01"): (7, None, None),
        ("north", "2024-05-04"): (4, None, -3),
        ("north", "2024-05-05"): (None, None, None),
    }
