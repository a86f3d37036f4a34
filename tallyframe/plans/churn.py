"""Telecom churn: loading the churn workbooks, regrouping id parts, and the churn model.

* Workbook load: every workbook in a folder is decoded in parallel, header names are made
  safe (spaces become underscores) and the sheet is stored as the ``telco_churn`` table.
* Id parts: each customer id is split at its hyphens, the pieces of all rows of an id are
  gathered, and the rows are unfolded again, one per occurrence.
* Churn model: a Spark ML pipeline (one-hot encoded categories, scaled numbers, logistic
  regression) trained on the training customers only and applied to held-out customers;
  the fitted pipeline is saved for later scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_location, read_table, shared_root
from tallyframe.sources.workbooks import read_workbooks
from tallyframe.tables.catalog import store_table

# Attribute columns used as categories and as numbers by the churn model.
CATEGORICAL = [
    "gender", "senior_citizen", "partner", "dependents", "phone_service", "internet_service",
    "contract", "paperless_billing", "payment_method",
]
NUMERIC = ["tenure_months", "monthly_charges", "total_charges_value"]
# Last characters of the customer ids held out for testing the model.
HOLDOUT_SUFFIXES = ["A", "B", "C", "D", "E"]


def id_parts(churn: DataFrame) -> DataFrame:
    """Every row's id pieces, and the list of piece arrays of all rows of that id.

    The pieces depend only on the id, so the gathered list is the row's pieces repeated
    once per row of the id: rows are counted per id (combined map-side, so a hot id never
    lands whole in one task) and the count is joined back, with adaptive execution
    splitting a hot id on the join.
    """
    rows = churn.select("customer_id", F.split("customer_id", "-", -1).alias("parts"))
    counts = churn.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return rows.join(counts, "customer_id").select(
        "customer_id", F.array_repeat("parts", F.col("n")).alias("all_parts"), "parts"
    )


def load_workbooks(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Read every churn workbook in ``folder`` and replace the stored ``telco_churn``."""
    return store_table(spark, read_workbooks(spark, folder), "telco_churn", root)


def with_features(churn: DataFrame) -> DataFrame:
    """Distinct rows with the label and a numeric total charges (blank text: no charges)."""
    total = F.trim("total_charges")
    return churn.distinct().withColumns(
        {
            "label": (F.col("churn_label") == "Yes").cast("double"),
            "total_charges_value": F.when(total == "", F.lit(0.0)).otherwise(total.try_cast("double")),
        }
    ).fillna(0.0, subset=["total_charges_value"])


def is_holdout(customer_id) -> F.Column:
    return F.substring(customer_id, -1, 1).isin(*HOLDOUT_SUFFIXES)


def churn_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC, outputCol="numbers"),
            StandardScaler(inputCol="numbers", outputCol="scaled"),
            VectorAssembler(inputCols=encoded + ["scaled"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )


def train(churn: DataFrame) -> PipelineModel:
    """Fit the pipeline on training customers only (held-out labels are never seen)."""
    data = with_features(churn)
    return churn_pipeline().fit(data.filter(~is_holdout("customer_id")))


def score(model: PipelineModel, churn: DataFrame) -> DataFrame:
    """Churn probability of each held-out customer id."""
    test = with_features(churn).filter(is_holdout("customer_id"))
    scored = model.transform(test).select(
        "customer_id", vector_to_array("probability")[1].alias("p")
    )
    return scored.groupBy("customer_id").agg(F.avg("p").alias("churn_probability"))


def model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on training customers, save the model, and score the held-out customers."""
    churn = read_table(spark, folder, "telco_churn")
    model = train(churn)
    model.write().save(fresh_location(spark, "models", "churn"))
    return score(model, churn)


def id_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's id pieces, and the list of piece arrays of all rows of that id."""
    return id_parts(read_table(spark, folder, "telco_churn"))


def workbook_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the workbooks found in ``folder`` into the stored churn table."""
    return load_workbooks(spark, folder, shared_root(spark))
