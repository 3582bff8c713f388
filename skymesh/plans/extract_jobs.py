"""Jobs over the accumulated air-quality extract rows and the run log.

Extract rows are one row per cell, hour and extract file; overlapping runs
deliver the same fact key several times with revised values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.periods import (DEFAULT_HISTORY_LAG_DAYS, DEFAULT_HISTORY_SPAN_DAYS,
                                       forecast_window, month_chunks, trailing_window)
from skymesh.functions.timefns import local_date, local_day_range, local_wall_time
from skymesh.operators import quality
from skymesh.operators.dedup import latest_delivery
from skymesh.plans.geo_jobs import master_project
from skymesh.plans.ingest_jobs import (dataset_csv_scan, measurements_nan_to_null,
                                       nan_to_null_rows, source_variables)
from skymesh.sources.catalog import AIR_QUALITY, FACT_KEY, FORECAST
from skymesh.sources.tables import read_table

# Default run days of the trailing-window and forecast-horizon examples.
TRAILING_AS_OF = dt.date(2024, 1, 20)
HORIZON_AS_OF = dt.date(2024, 6, 20)
HORIZON_ASKED_DAYS = 10
# Historical extracts: the default range and chunk length in months.
HISTORICAL_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
RECENT_RUNS = 5


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest row per fact key across all extract rows."""
    return latest_delivery(dataset_csv_scan(spark, root))


def accumulated_facts(spark: SparkSession, root: str) -> DataFrame:
    """The accumulated dataset of all extract rows: latest row per fact key."""
    return latest_delivery(dataset_csv_scan(spark, root))


def dataset_sort(spark: SparkSession, root: str) -> DataFrame:
    """Accumulated facts in ascending cell, time and data type, NULL data types last
    (a range-partitioned sort)."""
    return accumulated_facts(spark, root).orderBy(
        "cell_id", "valid_time", F.col("data_type").asc_nulls_last())


def rows_by_data_type(spark: SparkSession, root: str) -> DataFrame:
    """Row count per data type of the accumulated facts; NULL is its own group."""
    return accumulated_facts(spark, root).groupBy("data_type").agg(F.count("*").alias("n_rows"))


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the accumulated facts and of the location dimension, as one row."""
    facts = accumulated_facts(spark, root).select(F.lit(1).alias("f"), F.lit(0).alias("d"))
    dims = master_project(spark, root).select(F.lit(0).alias("f"), F.lit(1).alias("d"))
    both = facts.unionByName(dims)
    return both.agg(F.sum("f").cast("long").alias("fact_rows"),
                    F.sum("d").cast("long").alias("dimension_rows"))


def trailing_window_rows(spark: SparkSession, root: str, as_of=TRAILING_AS_OF,
                         lag: int = DEFAULT_HISTORY_LAG_DAYS,
                         span: int = DEFAULT_HISTORY_SPAN_DAYS) -> DataFrame:
    """Extract rows whose local day is in the trailing window before ``as_of``."""
    w = trailing_window(as_of, lag, span)
    return dataset_csv_scan(spark, root).where(local_day_range("valid_time", w.start, w.end))


def forecast_horizon_rows(spark: SparkSession, root: str, as_of=HORIZON_AS_OF,
                          days: int | None = HORIZON_ASKED_DAYS,
                          source: str = AIR_QUALITY) -> DataFrame:
    """Forecast extract rows within the horizon from ``as_of`` (air quality caps it at 7)."""
    w = forecast_window(source, as_of, days)
    rows = dataset_csv_scan(spark, root)
    return rows.where((F.col("data_type") == FORECAST)
                      & local_day_range("valid_time", w.start, w.end))


def local_time(spark: SparkSession, root: str) -> DataFrame:
    """Stored UTC hours shown as local wall-clock time and date."""
    rows = dataset_csv_scan(spark, root)
    return rows.select("cell_id", "valid_time", "data_type",
                       local_wall_time("valid_time").alias("local_time"),
                       local_date("valid_time").alias("local_date"))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Air-quality extract rows breaking range rules, with the rules broken."""
    return quality.range_violations(nan_to_null_rows(spark, root), quality.AIR_QUALITY_RULES,
                                    ["cell_id", "valid_time", "data_type", "inserted_at"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the fact columns that must be filled."""
    return quality.null_counts(nan_to_null_rows(spark, root))


def check_data_type(spark: SparkSession, root: str) -> DataFrame:
    """data_type values other than exactly historical or forecast."""
    return quality.bad_data_types(dataset_csv_scan(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys held by more than one extract row."""
    return quality.duplicate_keys(dataset_csv_scan(spark, root), FACT_KEY)


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Extract cell ids with no row in the location dimension."""
    return quality.orphan_cells(dataset_csv_scan(spark, root), master_project(spark, root))


def revision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and data type: keys, keys delivered again by later runs, most deliveries."""
    rows = dataset_csv_scan(spark, root)
    for c in FACT_KEY:
        rows = rows.where(F.col(c).isNotNull())
    per_key = rows.groupBy(*FACT_KEY).agg(F.count_distinct("inserted_at").alias("deliveries"))
    return per_key.groupBy("cell_id", "data_type").agg(
        F.count("*").alias("n_keys"),
        F.count_if(F.col("deliveries") >= 2).cast("long").alias("revised_keys"),
        F.max("deliveries").cast("long").alias("max_deliveries"))


def recent_runs(spark: SparkSession, root: str, n: int = RECENT_RUNS) -> DataFrame:
    """The ``n`` run-log rows with the greatest run_id, newest first."""
    return read_table(spark, root, "run_log").orderBy(F.desc("run_id")).limit(n)


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per source and phase: entries, skips, rows written and the latest skip's error."""
    log = read_table(spark, root, "run_log")
    skipped = F.col("status") == "skipped"
    return log.groupBy("source", "phase").agg(
        F.count("*").alias("entries"),
        F.count_if(skipped).cast("long").alias("skipped"),
        F.sum("rows_written").cast("long").alias("rows_written"),
        F.max(F.when(skipped, F.struct("started_at", "run_id", "error"))).getField("error")
        .alias("last_error"))


def done_chunks(run_log: DataFrame) -> DataFrame:
    """Historical chunks the run log records as written: source, chunk_start, chunk_end."""
    return (run_log.where((F.col("command") == "historical") & (F.col("status") == "success")
                          & (F.col("phase") == "historical"))
            .select("source", F.col("window_start").alias("chunk_start"),
                    F.col("window_end").alias("chunk_end")))


def pending_chunks(planned: DataFrame, done: DataFrame) -> DataFrame:
    return planned.join(done, ["source", "chunk_start", "chunk_end"], "left_anti")


def pending_partitions(spark: SparkSession, root: str, start=HISTORICAL_RANGE[0],
                       end=HISTORICAL_RANGE[1], months: int = 1,
                       sources=("weather", "air_quality")) -> DataFrame:
    """Planned month chunks per source that the run log does not record as done."""
    planned = month_chunks(spark, start, end, months, sources)
    return pending_chunks(planned, done_chunks(read_table(spark, root, "run_log")))


def observed_facts(spark: SparkSession, root: str) -> DataFrame:
    """Latest extract rows that are observations, NaN as NULL."""
    vars_ = source_variables(spark, root, AIR_QUALITY)
    facts = measurements_nan_to_null(latest_per_key(spark, root), vars_)
    return facts.where(F.col("data_type") == "historical")


def check_ranges_weather(spark: SparkSession, root: str) -> DataFrame:
    """Flattened weather rows breaking range rules, with the rules broken."""
    from skymesh.plans.ingest_jobs import union_batches
    return quality.range_violations(union_batches(spark, root), quality.WEATHER_RULES,
                                    ["cell_id", "valid_time", "data_type"])
