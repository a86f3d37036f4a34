"""The sales model on items that it has not seen."""

import numpy as np
import pytest

from tallyframe.plans import outlet_sales
from tests.conftest import assert_same_rows, duck_rows

HELD_OUT_SQL = """
SELECT item_identifier, outlet_identifier, item_outlet_sales FROM outlet_stock
WHERE substr(item_identifier, 3, 1) IN ('A', 'B', 'C', 'D', 'E')
"""
TRAINING_MEAN_SQL = """
SELECT avg(item_outlet_sales) FROM outlet_stock
WHERE coalesce(substr(item_identifier, 3, 1), '') NOT IN ('A', 'B', 'C', 'D', 'E')
"""


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_predicts_every_held_out_row(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = outlet_sales.sales_model_job(spark, folder).cache()
    assert_same_rows(got.drop("predicted_sales"), duck_rows(folder, HELD_OUT_SQL))
    assert got.where("predicted_sales IS NULL").isEmpty()


def test_beats_the_mean(spark, sf001):
    rows = outlet_sales.sales_model_job(spark, sf001).dropna(subset=["item_outlet_sales"]).toPandas()
    mean = duck_rows(sf001, TRAINING_MEAN_SQL)[0][0]

    def error(guess):
        return np.sqrt(((rows["item_outlet_sales"] - guess) ** 2).mean())

    assert error(rows["predicted_sales"]) <= 0.95 * error(mean)
