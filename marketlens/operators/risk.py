"""Bad-order risk: a logistic model of the bad-order label learned from earlier orders.

Features come only from the order fact, and none from the label or its siblings such as tickets and
refunds: cooking time and whether it is known, basket value, discount and commission, the hour and
weekday of the order, and the subscription flag. Training and scoring are distributed (MLlib); scoring is row-wise, so a
score does not depend on how the scored orders are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_BEFORE = dt.date(2026, 1, 1)
SCORE_FROM = dt.date(2026, 1, 1)
SCORE_TO = dt.date(2026, 2, 11)

FEATURES = ["cooking", "cooking_missing", "log_gmv", "discount_share", "commission_share", "hour", "weekend", "subscription"]


def _features(orders: DataFrame) -> DataFrame:
    gmv = F.coalesce(F.col("gmv"), F.col("price_after_discount")).cast("double")
    listed = F.col("price_before_discount").cast("double")
    return orders.select(
        "order_id",
        F.col("is_bad").cast("double").alias("label"),
        F.coalesce(F.col("cooking_minutes").cast("double"), F.lit(0.0)).alias("cooking"),
        F.col("cooking_minutes").isNull().cast("double").alias("cooking_missing"),
        F.log1p(F.greatest(gmv, F.lit(0.0))).alias("log_gmv"),
        F.coalesce(F.when(listed > 0, F.col("item_discount").cast("double") / listed), F.lit(0.0)).alias("discount_share"),
        F.coalesce(F.when(listed > 0, F.col("commission").cast("double") / listed), F.lit(0.0)).alias("commission_share"),
        F.hour("created_ts").cast("double").alias("hour"),
        F.dayofweek("order_date").isin(1, 7).cast("double").alias("weekend"),
        F.coalesce(F.col("is_subscription"), F.lit(False)).cast("double").alias("subscription"),
    )


def bad_order_risk(
    orders: DataFrame,
    train_before: dt.date = TRAIN_BEFORE,
    score_from: dt.date = SCORE_FROM,
    score_to: dt.date = SCORE_TO,
) -> DataFrame:
    """Risk in [0, 1] that each delivered order dated in the scoring range goes badly."""
    delivered = orders.where(F.col("state") == "delivered")
    train = delivered.where((F.col("order_date") < F.lit(train_before)) & F.col("is_bad").isNotNull())
    train = _features(train).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    train.unpersist()
    scored = delivered.where((F.col("order_date") >= F.lit(score_from)) & (F.col("order_date") <= F.lit(score_to)))
    return model.transform(_features(scored)).select("order_id", vector_to_array("probability")[1].alias("risk"))
