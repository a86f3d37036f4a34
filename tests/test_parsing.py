"""Bad texts and unknown statuses in raw exports; all rows are made up."""

from tallyframe.functions.parsing import decimal_from_text, wallclock_from_text
from tallyframe.plans import market, responses
from tests.conftest import assert_same_rows

BAD_TIMES = ["N/A", "", None, "2024-05-01\n", "2024-05-01 10:00:00\n", "2024-02-30", " 2024-05-01", "01/05/2024 10:00"]


def test_texts_that_only_look_right_are_unknown(spark):
    df = spark.createDataFrame([(t,) for t in BAD_TIMES], "t string")
    assert all(row[0] is None for row in df.select(wallclock_from_text("t")).collect())
    numbers = spark.createDataFrame([("1.5",), (" 2 ",), ("3\n",), ("Rs.4",)], "t string").select(decimal_from_text("t"))
    assert [row[0] and float(row[0]) for row in numbers.collect()] == [1.5, 2.0, None, None]


def test_payments_of_orders_with_a_bad_purchase_time(spark):
    orders = [(str(i), t, None) for i, t in enumerate([*BAD_TIMES, "2024-05-02"])]
    orders = spark.createDataFrame(orders, "order_id string, order_purchase_timestamp string, updated_at timestamp_ntz")
    payments = spark.createDataFrame([(str(i), "voucher", 2.0) for i in range(12)], "order_id string, payment_type string, payment_value double")
    assert_same_rows(
        market.payment_mix(payments, orders), [(None, "voucher", 8, 16.0, 1.0), ("2024-05", "voucher", 1, 2.0, 1.0)]
    )


def test_replies_without_a_status_are_rejected(spark):
    replies = spark.createDataFrame([(1, 200, "{}"), (2, None, "{}"), (3, 404, None)], "response_id long, status_code int, body string")
    assert_same_rows(responses.status_split(replies), [(1, 200, True), (2, None, False), (3, 404, False)])
    assert_same_rows(responses.rejected(replies), [(2, None), (3, 404)])
    assert [row.response_id for row in responses.accepted(replies).collect()] == [1]
