"""Jobs that learn from the collected data or trace it: corrected forecasts and the origin of bad air."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.timefns import epoch_of, instant
from skymesh.operators.correction import apply_correction, fit_correction, with_issue_means
from skymesh.operators.dedup import keep_latest, latest_delivery
from skymesh.operators.grid import DEFAULT_GRID
from skymesh.operators.trajectories import trace_origins
from skymesh.plans.analytics_jobs import AQI_THRESHOLD
from skymesh.plans.extract_jobs import HISTORICAL_RANGE, observed_facts
from skymesh.plans.ingest_jobs import dataset_csv_scan, weather_history_load
from skymesh.session import new_run_dir
from skymesh.sources.catalog import FORECAST, HISTORICAL

# Forecasts inserted from this time on are corrected by what was known before it.
LEARNT_UNTIL = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def forecast_correction(spark: SparkSession, root: str, until: dt.datetime = LEARNT_UNTIL) -> DataFrame:
    """PM2.5 forecasts since ``until``, corrected by a model of the misses known by then.

    The model is stored in the shared work folder and read back before it corrects.  While
    there is no past forecast with an observation, forecasts stay as they are.
    """
    rows = dataset_csv_scan(spark, root)
    value = F.when((F.col("pm2_5") >= 0) & ~F.isnan("pm2_5"), F.col("pm2_5"))
    known = F.col("inserted_at") < instant(epoch_of(until))
    key = ["cell_id", "valid_time"]

    def issued(when) -> DataFrame:
        """Every forecast of each issue, once."""
        once = keep_latest(rows.where((F.col("data_type") == FORECAST) & when), [*key, "inserted_at"], ["insertion_id"])
        return with_issue_means(once.select(*key, "inserted_at", value.alias("forecast")))

    def observed(some: DataFrame) -> DataFrame:
        return latest_delivery(some.where(F.col("data_type") == HISTORICAL)).select(*key, value.alias("observed"))

    model = f"{new_run_dir(spark, 'correction')}/model"
    learnt = fit_correction(issued(known).join(observed(rows.where(known)), key), model)
    latest = keep_latest(issued(~known), key, ["inserted_at"]).where("forecast IS NOT NULL")
    corrected = (apply_correction(latest, model) if learnt
                 else latest.withColumn("corrected", F.col("forecast").cast("double")))
    return corrected.join(observed(rows), key, "left").select(*key, "forecast", "corrected", "observed")


def air_origin(spark: SparkSession, root: str, threshold: float = AQI_THRESHOLD, start=HISTORICAL_RANGE[0],
               end=HISTORICAL_RANGE[1]) -> DataFrame:
    """Where the air of each observed hour above ``threshold`` was up to a day before, by the wind at 100 m."""
    bad = observed_facts(spark, root).where(
        (F.col("us_aqi") > threshold) & F.col("cell_id").between(0, DEFAULT_GRID.n_cells - 1))
    winds = weather_history_load(spark, root, start, end).select(
        "cell_id", "valid_time", F.col("wind_speed_100m").alias("speed"), F.col("wind_direction_100m").alias("direction"))
    return trace_origins(bad.select("cell_id", "valid_time", F.col("us_aqi").alias("level")), winds,
                         DEFAULT_GRID).withColumnRenamed("level", "us_aqi")
