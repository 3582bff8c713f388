"""A linear model that corrects forecasts by what their own issue says around them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INPUTS = ["forecast", "issue_mean", "same_hour_mean", "near_mean"]
NEAR_SECONDS = 3 * 3600


def with_issue_means(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` with the means of ``forecast`` over the cell's rows of the same issue.

    They cover the whole issue, its same hours of the day, and the hours near the row.
    An issue is what was inserted at one time, so no later forecast is used, and it has no
    more rows than a forecast has hours.  An infinite forecast counts in no mean.
    """
    issue = Window.partitionBy("cell_id", "inserted_at")
    seconds = F.unix_seconds("valid_time")
    mean = F.avg(F.when(F.col("forecast") < float("inf"), F.col("forecast")))
    return forecasts.withColumns({
        "issue_mean": mean.over(issue),
        "same_hour_mean": mean.over(Window.partitionBy("cell_id", "inserted_at", F.pmod(seconds, F.lit(86400)))),
        "near_mean": mean.over(issue.orderBy(seconds).rangeBetween(-NEAR_SECONDS, NEAR_SECONDS))})


def fit_correction(pairs: DataFrame, path: str) -> bool:
    """Learn ``observed`` from the inputs in one pass over ``pairs`` and store the model in ``path``.

    Returns False, and stores nothing, if there are no finite pairs.
    """
    finite = [F.col(c) < float("inf") for c in (*INPUTS, "observed")]
    for condition in finite:
        pairs = pairs.where(condition)
    pairs = pairs.select(*INPUTS, F.col("observed").cast("double").alias("observed")).checkpoint()
    if pairs.isEmpty():
        return False
    # The slight penalty keeps the weights small while there are few pairs.
    line = LinearRegression(featuresCol="inputs", labelCol="observed", solver="normal", regParam=0.1)
    Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), line]).fit(pairs).write().save(path)
    return True


def apply_correction(forecasts: DataFrame, path: str) -> DataFrame:
    """``forecasts`` with ``corrected``, by the model stored in ``path``; never below 0.

    A forecast that the model has no finite answer to stays as it is.
    """
    usable = forecasts.withColumns({c: F.coalesce(c, "forecast") for c in INPUTS[1:]})
    answer = F.col("prediction")
    return PipelineModel.load(path).transform(usable).withColumn(
        "corrected", F.when(F.abs(answer) < float("inf"), F.greatest(answer, F.lit(0.0)))
        .otherwise(F.col("forecast").cast("double"))).drop("inputs", "prediction")
