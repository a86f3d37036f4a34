"""A model of what an item sells in an outlet.

A random forest learns from item and outlet attributes.  Items whose identifier has one of
``HELD_OUT`` as its third character are left out of learning and get predictions instead.
Attributes that are missing or that the model has not seen are a category of their own, and missing
numbers are -1, so every row gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_location, read_table

CATEGORIES = ["item_fat_content", "item_type", "outlet_size", "outlet_location_type", "outlet_type"]
NUMBERS = ["item_mrp", "item_weight", "item_visibility", "outlet_establishment_year"]
SALES = "item_outlet_sales"
HELD_OUT = ["A", "B", "C", "D", "E"]


def is_held_out() -> Column:
    return F.coalesce(F.substring("item_identifier", 3, 1).isin(HELD_OUT), F.lit(False))


def train(stock: DataFrame) -> PipelineModel:
    """Fit the model on rows with known sales that are not held out."""
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMBERS + encoded, outputCol="features"),
        RandomForestRegressor(
            labelCol=SALES, predictionCol="predicted_sales", numTrees=30, maxDepth=7, featureSubsetStrategy="0.5", seed=1
        ),
    ]
    known = stock.where(~is_held_out() & F.col(SALES).isNotNull())
    return Pipeline(stages=stages).fit(known.fillna(-1, NUMBERS))


def predict(model: PipelineModel, stock: DataFrame) -> DataFrame:
    """Sales and predicted sales of every held-out row."""
    return model.transform(stock.where(is_held_out()).fillna(-1, NUMBERS)).select(
        "item_identifier", "outlet_identifier", SALES, "predicted_sales"
    )


def sales_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn sales from attributes, save the model, and predict the held-out items' sales."""
    stock = read_table(spark, folder, "outlet_stock")
    model = train(stock)
    model.write().save(fresh_location(spark, "models", "outlet_sales"))
    return predict(model, stock)
