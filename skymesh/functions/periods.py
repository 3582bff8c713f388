"""Date windows of the extract commands: trailing history, forecast horizon,
month chunks and the first date each upstream source offers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.timefns import as_date

# Trailing history settings: the window ends `lag` days before the run day and spans `span` days.
DEFAULT_HISTORY_LAG_DAYS = 5
DEFAULT_HISTORY_SPAN_DAYS = 3
# Forecast horizons: the default, the most the weather source serves, the cap of air quality.
DEFAULT_FORECAST_DAYS = 7
WEATHER_MAX_FORECAST_DAYS = 16
AIR_QUALITY_MAX_FORECAST_DAYS = 7
# First day each source has history for.
FIRST_AVAILABLE = {"weather": dt.date(1940, 1, 1), "air_quality": dt.date(2022, 8, 1)}


@dataclass(frozen=True)
class Window:
    start: dt.date
    end: dt.date


def trailing_window(as_of, lag: int = DEFAULT_HISTORY_LAG_DAYS,
                    span: int = DEFAULT_HISTORY_SPAN_DAYS) -> Window:
    """Days ``[as_of - lag - (span - 1), as_of - lag]``."""
    day = as_date(as_of)
    end = day - dt.timedelta(days=lag)
    return Window(end - dt.timedelta(days=span - 1), end)


def forecast_days(source: str, asked: int | None = None,
                  default: int = DEFAULT_FORECAST_DAYS) -> int:
    """Horizon in days: 0 or None means the default; weather rejects more than
    16 days, air quality is clamped to 7."""
    n = asked or default
    if n < 0:
        raise ValueError(f"forecast horizon must not be negative, got {n}")
    if source == "air_quality":
        return min(n, AIR_QUALITY_MAX_FORECAST_DAYS)
    if n > WEATHER_MAX_FORECAST_DAYS:
        raise ValueError(f"weather forecasts reach at most {WEATHER_MAX_FORECAST_DAYS} days, asked {n}")
    return n


def forecast_window(source: str, as_of, asked: int | None = None) -> Window:
    day = as_date(as_of)
    n = forecast_days(source, asked)
    return Window(day, day + dt.timedelta(days=n - 1))


def month_chunks(spark: SparkSession, start, end, months: int, sources=None) -> DataFrame:
    """Split ``[start, end]`` into chunks of ``months`` months.

    The first chunk starts at ``start``; later ones start on the first of a
    month counted from the start month; the last one is clipped to ``end``.
    A start after the end gives no chunks.  With ``sources`` the chunks are
    listed once per source, clipped to the first date that source offers.
    """
    if months < 1:
        raise ValueError("chunks must span at least one month")
    first, last = as_date(start), as_date(end)
    names = list(sources) if sources is not None else [None]
    plan = spark.createDataFrame(
        [(s, first, last, FIRST_AVAILABLE.get(s, dt.date(1, 1, 1))) for s in names],
        "source string, range_start date, range_end date, first_day date")
    base = F.trunc("range_start", "month")
    n_months = F.months_between(F.trunc("range_end", "month"), base).cast("int")
    chunks = (plan.where(F.col("range_start") <= F.col("range_end"))
              .select("source", "range_start", "range_end", "first_day",
                      F.explode(F.sequence(F.lit(0), F.floor(n_months / F.lit(months)).cast("int")))
                      .alias("k"))
              .select("source", "first_day",
                      F.greatest(F.add_months(base, F.col("k") * months), F.col("range_start"))
                      .alias("chunk_start"),
                      F.least(F.date_sub(F.add_months(base, (F.col("k") + 1) * months), 1),
                              F.col("range_end")).alias("chunk_end")))
    if sources is None:
        return chunks.select("chunk_start", "chunk_end")
    return availability_clip(chunks)


def availability_clip(chunks: DataFrame) -> DataFrame:
    """Drop chunks that end before the source's first day and clip the one straddling it."""
    return (chunks.where(F.col("chunk_end") >= F.col("first_day"))
            .select("source", F.greatest("chunk_start", "first_day").alias("chunk_start"),
                    "chunk_end"))
