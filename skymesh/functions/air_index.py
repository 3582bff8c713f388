"""The national air-quality index: daily pollutant levels placed on one scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skymesh.functions.timefns import local_date

# Index values at the five levels below; 0 lies at level 0.
INDEX_STEPS = (50, 100, 200, 300, 400)
HIGHEST_INDEX = 500
# Levels in micrograms per cubic metre that reach each index value.
LEVELS = {
    "pm10": (50, 100, 250, 350, 430),
    "pm2_5": (30, 60, 90, 120, 250),
    "nitrogen_dioxide": (40, 80, 180, 280, 400),
    "sulphur_dioxide": (40, 80, 380, 800, 1600),
    "ozone": (50, 100, 168, 208, 748),
    "carbon_monoxide": (1000, 2000, 10000, 17000, 34000),
}
# Judged by the day's worst mean over eight hours; the others by the day's mean.
EIGHT_HOUR_POLLUTANTS = ("ozone", "carbon_monoxide")
PARTICLES = ("pm10", "pm2_5")
LEAST_VALUES = 16
LEAST_POLLUTANTS = 3


def index_of(level: Column, levels: tuple[float, ...]) -> Column:
    """Index of a level: straight lines between the steps, the last one going on up to 500."""
    lows, low_indices = (0, *levels[:-1]), (0, *INDEX_STEPS[:-1])
    value = None
    for low, high, at, upto in zip(lows, levels, low_indices, INDEX_STEPS):
        line = F.lit(float(at)) + (level - F.lit(float(low))) * F.lit((upto - at) / (high - low))
        value = F.when(level <= high, line) if value is None else value.when(
            (level <= high) if upto != INDEX_STEPS[-1] else F.lit(True), line)
    return F.when(level.isNotNull(), F.least(value, F.lit(float(HIGHEST_INDEX))))


def daily_air_index(facts: DataFrame) -> DataFrame:
    """``cell_id, local_date, aqi, main_pollutant, n_pollutants`` from hourly observations.

    ``facts`` has at most one row per cell and time.  A missing, NaN or negative
    value does not count.  A pollutant takes part in a day on which it has 16 values; a day
    needs three pollutants, particles among them.  The index is that of the worst
    pollutant (ties: the one listed first in ``LEVELS``).  Eight-hour means end at
    any of the day's hours and reach back into the day before.
    """
    values = facts.select(
        "cell_id", "valid_time", local_date("valid_time").alias("local_date"),
        *[F.when(~F.isnan(c) & (F.col(c) >= 0), F.col(c).cast("double")).alias(c) for c in LEVELS])
    eight_hours = (Window.partitionBy("cell_id").orderBy(F.unix_micros("valid_time"))
                   .rangeBetween(1 - 8 * 3600 * 1_000_000, 0))
    values = values.withColumns({f"{c}_8h": F.avg(c).over(eight_hours) for c in EIGHT_HOUR_POLLUTANTS})
    days = values.groupBy("cell_id", "local_date").agg(*[
        F.when(F.count(c) >= LEAST_VALUES, F.max(f"{c}_8h") if c in EIGHT_HOUR_POLLUTANTS else F.avg(c)).alias(c)
        for c in LEVELS])
    # The greatest struct is the greatest index, then the first pollutant.
    found = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), F.struct(index_of(F.col(c), levels).alias("aqi"),
                                              F.lit(-place).alias("place"), F.lit(c).alias("name")))
        for place, (c, levels) in enumerate(LEVELS.items())]))
    return (days.where(F.coalesce(*PARTICLES).isNotNull()).withColumn("found", found)
            .where(F.size("found") >= LEAST_POLLUTANTS)
            .select("cell_id", "local_date", F.array_max("found").alias("worst"), F.size("found").alias("n"))
            .select("cell_id", "local_date", "worst.aqi", F.col("worst.name").alias("main_pollutant"),
                    F.col("n").alias("n_pollutants")))
