"""Analysis over the star schema: facts joined to the location dimension by cell id.

Location labels live only in the dimension, one row per grid cell; its size
is bounded by the grid, so it is broadcast to the fact scan when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.timefns import local_date
from skymesh.operators.grid import DEFAULT_GRID
from skymesh.operators.joins import bounded_by_grid
from skymesh.plans.extract_jobs import latest_per_key, observed_facts
from skymesh.plans.geo_jobs import master_project, region_mask
from skymesh.plans.ingest_jobs import (DEFAULT_AS_OF, air_quality_forecast_load,
                                       air_quality_history_load, measurements_nan_to_null,
                                       source_variables, weather_forecast_load,
                                       weather_history_load)
from skymesh.sources.catalog import AIR_QUALITY, FACT_KEY

# Hourly US AQI above which an observed hour counts as an exceedance.
AQI_THRESHOLD = 150.0
SAMPLE_ROWS = 10


def _dimension(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension, computed once however often a query uses it."""
    return bounded_by_grid(master_project(spark, root).checkpoint(), DEFAULT_GRID)


def cross_source_join(spark: SparkSession, root: str) -> DataFrame:
    """Weather beside air quality for the same cell, hour and data type."""
    cells = region_mask(spark, root).select("cell_id").checkpoint()
    weather = weather_history_load(spark, root, cells=cells).unionByName(
        weather_forecast_load(spark, root, cells=cells))
    air = air_quality_history_load(spark, root, cells=cells).unionByName(
        air_quality_forecast_load(spark, root, cells=cells))
    joined = weather.select(*FACT_KEY, "temperature_2m", "relative_humidity_2m",
                            "wind_speed_10m").join(
        air.select(*FACT_KEY, "pm2_5", "pm10", "us_aqi"), list(FACT_KEY))
    return joined.select(*FACT_KEY, "temperature_2m", "relative_humidity_2m", "wind_speed_10m",
                         "pm2_5", "pm10", "us_aqi")


def district_daily_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """Observed air quality per district and local day: hours, mean PM2.5, worst AQI."""
    dim = _dimension(spark, root).where(F.col("district").isNotNull()).select(
        "cell_id", "state", "district")
    rows = observed_facts(spark, root).join(dim, "cell_id")
    return (rows.groupBy("state", "district", local_date("valid_time").alias("local_date"))
            .agg(F.count("*").alias("n_hours"),
                 F.avg(F.col("pm2_5").cast("double")).alias("mean_pm2_5"),
                 F.max("us_aqi").alias("max_us_aqi")))


def forecast_vs_observed_air(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: number of hours with both a forecast and an observed PM2.5, bias and MAE."""
    vars_ = source_variables(spark, root, AIR_QUALITY)
    facts = measurements_nan_to_null(latest_per_key(spark, root), vars_).where(
        F.col("pm2_5").isNotNull())
    fc = facts.where(F.col("data_type") == "forecast").select(
        "cell_id", "valid_time", F.col("pm2_5").cast("double").alias("f"))
    ob = facts.where(F.col("data_type") == "historical").select(
        "cell_id", "valid_time", F.col("pm2_5").cast("double").alias("o"))
    diff = fc.join(ob, ["cell_id", "valid_time"]).select("cell_id", (F.col("f") - F.col("o"))
                                                          .alias("d"))
    return diff.groupBy("cell_id").agg(F.count("*").alias("n_pairs"),
                                       F.avg("d").alias("bias"),
                                       F.avg(F.abs("d")).alias("mae"))


def aqi_exceedance_hours(spark: SparkSession, root: str,
                         threshold: float = AQI_THRESHOLD) -> DataFrame:
    """Observed hours and hours above the AQI threshold, per cell and local month."""
    rows = observed_facts(spark, root)
    month = F.trunc(local_date("valid_time"), "month").alias("month")
    return rows.groupBy("cell_id", month).agg(
        F.count("*").alias("hours"),
        F.count_if(F.col("us_aqi") > F.lit(threshold)).cast("long").alias("exceed_hours"))


def largest_state(dim: DataFrame) -> DataFrame:
    """One row: the state with the most dimension cells (ties: smallest name)."""
    return (dim.where(F.col("state").isNotNull()).groupBy("state").count()
            .orderBy(F.desc("count"), F.asc("state")).limit(1).select("state"))


def state_forecast_temperature(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast hourly temperatures, with district labels, for the largest state."""
    dim = _dimension(spark, root)
    chosen = dim.join(F.broadcast(largest_state(dim)), "state", "left_semi")
    facts = weather_forecast_load(spark, root, as_of, cells=dim.select("cell_id"))
    return facts.join(chosen.select("cell_id", "district"), "cell_id").select(
        "cell_id", "valid_time", "district", "temperature_2m")


def location_sample(spark: SparkSession, root: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` fact rows, in key order, of the alphabetically first state."""
    dim = _dimension(spark, root)
    first_state = dim.where(F.col("state").isNotNull()).agg(F.min("state").alias("state"))
    cells = dim.join(F.broadcast(first_state), "state", "left_semi")
    rows = latest_per_key(spark, root).join(cells.select("cell_id", "district", "pincode"),
                                             "cell_id")
    return (rows.orderBy("cell_id", "valid_time", F.col("data_type").asc_nulls_last()).limit(n)
            .select("cell_id", "valid_time", "data_type", "district", "pincode", "pm2_5",
                    "us_aqi"))


def facts_by_location(spark: SparkSession, root: str, state: str | None = None,
                      data_type: str = "historical") -> DataFrame:
    """Latest fact rows of one state and data type with their location labels.

    ``state`` defaults to the alphabetically first state of the dimension.
    """
    dim = _dimension(spark, root).where(F.col("state").isNotNull())
    if state is None:
        chosen = dim.join(F.broadcast(dim.agg(F.min("state").alias("state"))), "state",
                          "left_semi")
    else:
        chosen = dim.where(F.col("state") == state)
    facts = latest_per_key(spark, root).where(F.col("data_type") == data_type)
    rows = facts.join(chosen.select("cell_id", "state", "district", "pincode"), "cell_id")
    return rows.select("cell_id", "valid_time", "data_type", "state", "district", "pincode",
                       "pm2_5", "pm10", "us_aqi")


def weather_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Observed weather per district and local day: hours, temperature range and
    mean, and total precipitation."""
    dim = _dimension(spark, root)
    named = dim.where(F.col("district").isNotNull()).select("cell_id", "state", "district")
    rows = weather_history_load(spark, root, cells=dim.select("cell_id")).join(named, "cell_id")
    return (rows.groupBy("state", "district", local_date("valid_time").alias("local_date"))
            .agg(F.count("*").alias("n_hours"),
                 F.min("temperature_2m").alias("min_temperature_2m"),
                 F.max("temperature_2m").alias("max_temperature_2m"),
                 F.avg(F.col("temperature_2m").cast("double")).alias("mean_temperature_2m"),
                 F.sum(F.col("precipitation").cast("double")).alias("total_precipitation")))
