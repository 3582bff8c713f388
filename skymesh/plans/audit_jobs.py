"""What was delivered, what is missing and how good it was."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skymesh.functions.air_index import daily_air_index
from skymesh.functions.timefns import local_day_number
from skymesh.operators.dedup import keep_latest
from skymesh.operators.flatten import flatten_responses, overlaps_window
from skymesh.operators.gaps import missing_runs
from skymesh.operators.grid import DEFAULT_GRID, GridSpec
from skymesh.operators.joins import semi_join_cells
from skymesh.operators.skill import error_measures
from skymesh.plans.extract_jobs import HISTORICAL_RANGE, dataset_csv_scan, observed_facts
from skymesh.plans.geo_jobs import region_mask
from skymesh.plans.ingest_jobs import (DEFAULT_RUN, history_request, load_facts,
                                       measurements_nan_to_null, responses, source_variables,
                                       window_bounds)
from skymesh.sources.catalog import AIR_QUALITY, FACT_KEY, FORECAST, HISTORICAL, SOURCES, WEATHER
from skymesh.sources.tables import read_table

# Codes and compass directions: their differences are no errors.
NOT_MEASURED_BY_DIFFERENCE = ("weather_code", "is_day", "wind_direction_10m", "wind_direction_100m")
# A request for more than so many variables or days counts as several calls.
FREE_VARIABLES = FREE_DAYS = 14
# The most weighted calls that the upstream service allows.
QUOTAS = {"peak_minute": 600, "peak_hour": 5_000, "calls": 10_000, "month_calls": 300_000}


def history_gaps(spark: SparkSession, root: str, start=HISTORICAL_RANGE[0], end=HISTORICAL_RANGE[1],
                 spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Hours of observed history still missing per source and cell, as gaps to request again."""
    cells = region_mask(spark, root, spec).select("cell_id")

    def gaps(source: str) -> DataFrame:
        request = history_request(source, start, end)
        facts = load_facts(responses(spark, root, source), source_variables(spark, root, source), cells,
                           request, DEFAULT_RUN, spec)
        found = missing_runs(facts, cells, ["cell_id"], *window_bounds(request))
        return found.select(F.lit(source).alias("source"), "cell_id", "gap_start", "gap_end",
                            F.col("steps").alias("hours"))

    return reduce(DataFrame.unionByName, map(gaps, SOURCES))


def national_aqi_daily(spark: SparkSession, root: str) -> DataFrame:
    """The national air-quality index per cell and local day, from the observed pollutants."""
    return daily_air_index(observed_facts(spark, root))


def forecast_skill(spark: SparkSession, root: str, start=HISTORICAL_RANGE[0], end=HISTORICAL_RANGE[1],
                   spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """How far weather forecasts miss the later observation, by variable and days ahead.

    Every forecast issued counts, not only the latest of an hour; a response landed
    twice counts once.
    """
    cells = region_mask(spark, root, spec).select("cell_id")
    vars_ = source_variables(spark, root, WEATHER)
    names = [v.name for v in vars_ if v.name not in NOT_MEASURED_BY_DIFFERENCE]
    raw = responses(spark, root, WEATHER)
    request = history_request(WEATHER, start, end)
    observed = load_facts(raw, vars_, cells, request, DEFAULT_RUN, spec)
    issued = semi_join_cells(
        raw.where((F.col("data_type") == FORECAST) & overlaps_window(*window_bounds(request))), cells, spec)
    forecasts = flatten_responses(issued.distinct(), vars_, keep=("start_s",))
    lead_day = local_day_number("valid_time") - local_day_number(F.timestamp_seconds("start_s"))
    key = ["cell_id", "valid_time"]
    pairs = forecasts.select(*key, lead_day.alias("lead_day"), *[F.col(c).alias(f"f_{c}") for c in names]).join(
        observed.select(*key, *[F.col(c).alias(f"o_{c}") for c in names]), key)
    return error_measures(pairs, names, ["lead_day"])


def run_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The air-quality rows each run says it wrote, beside the stored rows that carry its id.

    A group without an id or data type matches nothing and is reported on its own.
    """
    group = ["insertion_id", "data_type"]
    logged = (read_table(spark, root, "run_log").where(F.col("source") == AIR_QUALITY)
              .groupBy("insertion_id", F.col("phase").alias("data_type"))
              .agg(F.sum("rows_written").alias("logged_rows")))
    # Counted per key first: a run may hold most rows, one of its keys does not.
    keys = dataset_csv_scan(spark, root).groupBy(*group, "cell_id", "valid_time").agg(F.count("*").alias("n"))
    stored = keys.groupBy(*group).agg(F.sum("n").alias("stored_rows"), F.count("*").alias("stored_keys"))
    return logged.join(stored, group, "full").select(
        *group, "logged_rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_rows", "stored_keys")])


def fact_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each air-quality fact, with the time in which it was the current one.

    A delivery with the same measurements as the one before confirms its version; any
    other starts a new one.  The versions current at a time are the facts of a report made then.
    """
    vars_ = source_variables(spark, root, AIR_QUALITY)
    names, key = [v.name for v in vars_], list(FACT_KEY)
    rows = dataset_csv_scan(spark, root).where(F.col("inserted_at").isNotNull())
    deliveries = measurements_nan_to_null(keep_latest(rows, [*key, "inserted_at"], ["insertion_id"]), vars_)
    # A key has as many rows here as runs delivered it.
    in_order = Window.partitionBy(*key).orderBy("inserted_at")
    values = F.struct(*names)
    changed = ~F.lag(values).over(in_order).eqNullSafe(values)
    versions = (deliveries.withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(in_order))
                .groupBy(*key, "version").agg(
                    F.min(F.struct("inserted_at", "insertion_id", *names)).alias("first"),
                    F.count("*").alias("deliveries")))
    until = F.lead("first.inserted_at").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, F.col("first.inserted_at").alias("current_from"), until.alias("current_to"),
                           "first.insertion_id", "deliveries", *[f"first.{c}" for c in names])


def sliding_peaks(requests: DataFrame, seconds: dict[str, int]) -> DataFrame:
    """``requests`` (host, landed_at, cost; one row per host and time) with, for each name in
    ``seconds``, the costs of that many seconds up to and including the row's time.

    Rows are dealt by stretches as long as the longest window; each stretch also sees
    the one before it, so a host's whole history never meets in one task.
    """
    longest = max(seconds.values()) * 1_000_000
    at = F.unix_micros("landed_at")
    spread = requests.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn(
        "stretch", F.floor(at / F.lit(longest)) + F.col("later"))
    near = Window.partitionBy("host", "stretch").orderBy(at)
    return spread.withColumns({name: F.sum("cost").over(near.rangeBetween(1 - s * 1_000_000, 0))
                               for name, s in seconds.items()}).where("later = 0").drop("later", "stretch")


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """How close the requests come to the upstream quotas, per host and day (UTC).

    Responses landed twice are one request.  Their arrays are compared by two hashes, so
    that none is shuffled.
    """
    def calls(source: str, host) -> DataFrame:
        rows = responses(spark, root, source)
        once = rows.select(*[c for c in rows.columns if c != "series"], F.xxhash64("series"), F.hash("series")).distinct()
        days = (F.col("end_s") - F.col("start_s")) / F.lit(86400 * FREE_DAYS)
        weight = max(len(source_variables(spark, root, source)) / FREE_VARIABLES, 1.0)
        return once.select(host.alias("host"), "landed_at", (F.greatest(days, F.lit(1.0)) * F.lit(weight)).alias("cost"))

    weather_host = F.when(F.col("data_type") == HISTORICAL, "archive").when(F.col("data_type") == FORECAST, "forecast")
    requests = (calls(WEATHER, weather_host).where(F.col("host").isNotNull())
                .unionByName(calls(AIR_QUALITY, F.lit("air_quality")))
                .groupBy("host", "landed_at").agg(F.sum("cost").alias("cost")))
    days = (sliding_peaks(requests, {"peak_minute": 60, "peak_hour": 3600})
            .groupBy("host", F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")).alias("usage_date"))
            .agg(F.sum("cost").alias("calls"), F.max("peak_minute").alias("peak_minute"), F.max("peak_hour").alias("peak_hour")))
    so_far = Window.partitionBy("host", F.trunc("usage_date", "month")).orderBy("usage_date")
    exceeded = reduce(lambda a, b: a | b, [F.col(c) > most for c, most in QUOTAS.items()])
    return days.withColumn("month_calls", F.sum("calls").over(so_far)).withColumn("exceeded", exceeded)
