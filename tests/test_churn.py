"""The churn model on customers that it has not seen, and the id pieces."""

import numpy as np

from tallyframe.plans import churn
from tallyframe.session import read_table


def test_model_ranks_held_out_customers(spark, sf001):
    rows = read_table(spark, sf001, "telco_churn").select("customer_id", "churn_label").distinct().collect()
    left = {r.customer_id: r.churn_label == "Yes" for r in rows if r.customer_id[-1] in churn.HOLDOUT_SUFFIXES}
    scores = {r.customer_id: r.churn_probability for r in churn.model_job(spark, sf001).collect()}
    assert scores.keys() == left.keys()
    yes, no = (np.array([scores[c] for c in left if left[c] == kind]) for kind in (True, False))
    wins = (yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2
    assert wins >= 0.8


def test_id_parts(spark, sf0001):
    ids = [r.customer_id for r in read_table(spark, sf0001, "telco_churn").select("customer_id").collect()]
    got = churn.id_parts_job(spark, sf0001).collect()
    assert len(got) == len(ids)
    assert sum(len(r.all_parts) for r in got) == sum(ids.count(i) for i in ids)
    assert all(part == r.all_parts[0] and "-".join(part) in ids for r in got for part in r.all_parts)
