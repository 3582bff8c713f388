"""Flattening landed responses into stamped fact rows, and the extract readers.

A load reads one source's landed responses, keeps those of one data type
whose time axis meets the window, keeps masked cells, flattens them to hourly
rows, keeps the rows whose local date is in the window, resolves overlapping
responses (latest landed wins) and stamps the run lineage.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.periods import Window, forecast_window
from skymesh.functions.timefns import as_date, instant, local_midnight_epoch
from skymesh.operators.dedup import latest_response_rows
from skymesh.operators.flatten import (count_mismatched, flatten_responses, mismatched_responses,
                                       nan_to_null, overlaps_window)
from skymesh.operators.grid import DEFAULT_GRID, GridSpec
from skymesh.operators.joins import semi_join_cells
from skymesh.operators.lineage import RunContext
from skymesh.sources.catalog import (AIR_QUALITY, FORECAST, HISTORICAL, WEATHER, Variable,
                                     schema_rows, variables)
from skymesh.sources.extracts import read_extracts
from skymesh.sources.postal import read_postal_points
from skymesh.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

RESPONSE_TABLES = {WEATHER: "weather_responses", AIR_QUALITY: "air_responses"}
# Defaults of the load commands: the run day, the history window and the run identity.
DEFAULT_AS_OF = dt.date(2024, 6, 20)
DEFAULT_HISTORY_WINDOW = Window(dt.date(2024, 6, 1), dt.date(2024, 6, 30))
DEFAULT_RUN = RunContext("run-0001", dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))


@dataclass(frozen=True)
class LoadRequest:
    """What one load reads: a source, a data type, the local-date window and,
    for forecasts, the latest landing instant (epoch seconds) allowed."""
    source: str
    data_type: str
    window: Window
    landed_before: int | None = None


def history_request(source: str, start=DEFAULT_HISTORY_WINDOW.start,
                    end=DEFAULT_HISTORY_WINDOW.end) -> LoadRequest:
    return LoadRequest(source, HISTORICAL, Window(as_date(start), as_date(end)))


def forecast_request(source: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> LoadRequest:
    """Forecast for ``days`` local days from ``as_of``, as issued by the end of that day."""
    window = forecast_window(source, as_of, days)
    issued_by = local_midnight_epoch(as_date(as_of) + dt.timedelta(days=1))
    return LoadRequest(source, FORECAST, window, issued_by)


def source_variables(spark: SparkSession, root: str, source: str) -> list[Variable]:
    """The variable list of ``source`` in the folder's catalog."""
    return variables(read_table(spark, root, "variable_catalog"), source)


def responses(spark: SparkSession, root: str, source: str) -> DataFrame:
    return read_table(spark, root, RESPONSE_TABLES[source])


def window_bounds(request: LoadRequest) -> tuple[int, int]:
    return (local_midnight_epoch(request.window.start),
            local_midnight_epoch(request.window.end + dt.timedelta(days=1)))


def requested_responses(raw: DataFrame, request: LoadRequest) -> DataFrame:
    """Responses of the request's data type that meet its window and had landed by then."""
    picked = raw.where((F.col("data_type") == request.data_type) & overlaps_window(*window_bounds(request)))
    if request.landed_before is not None:
        picked = picked.where(F.col("landed_at") < instant(request.landed_before))
    return picked


def load_facts(raw: DataFrame, vars_: list[Variable], cells: DataFrame, request: LoadRequest,
               run: RunContext, spec: GridSpec = DEFAULT_GRID,
               counter: Observation | None = None) -> DataFrame:
    """Stamped fact rows of one source, data type and window, for the given cells.

    Filters on data type, landing time and the response's time axis reach the
    Parquet scan, and only responses meeting the window are exploded.  The load counts
    requested responses whose arrays do not fit their time axis, for ``counter`` if given.
    """
    lo, hi = window_bounds(request)
    requested = count_mismatched(requested_responses(raw, request), len(vars_), counter)
    picked = semi_join_cells(requested, cells, spec)
    rows = flatten_responses(picked, vars_, keep=("landed_at", "start_s"))
    rows = rows.where((F.col("valid_time") >= instant(lo)) & (F.col("valid_time") < instant(hi)))
    facts = latest_response_rows(rows)
    return run.stamp(facts, request.source, request.data_type)


def report_mismatches(raw: DataFrame, vars_: list[Variable], source: str) -> int:
    """Log and count responses whose arrays do not fit their time axis."""
    bad = mismatched_responses(raw, len(vars_))
    n = bad.count()
    warn_of_mismatches(n, source)
    return n


def warn_of_mismatches(n: int, source: str) -> None:
    if n:
        log.warning("%d %s responses have arrays that do not match their time axis; "
                    "they yield no rows", n, source)


def _masked_cells(spark: SparkSession, root: str, spec: GridSpec) -> DataFrame:
    from skymesh.plans.geo_jobs import region_mask
    return region_mask(spark, root, spec)


def run_load(spark: SparkSession, root: str, request: LoadRequest,
             run: RunContext = DEFAULT_RUN, spec: GridSpec = DEFAULT_GRID,
             cells: DataFrame | None = None) -> DataFrame:
    vars_ = source_variables(spark, root, request.source)
    raw = responses(spark, root, request.source)
    cells = _masked_cells(spark, root, spec) if cells is None else cells
    return load_facts(raw, vars_, cells, request, run, spec)


def weather_history_load(spark: SparkSession, root: str, start=DEFAULT_HISTORY_WINDOW.start,
                         end=DEFAULT_HISTORY_WINDOW.end, cells: DataFrame | None = None) -> DataFrame:
    """Observed weather facts of the masked grid for a local-date window.

    ``cells``, here and in the other loads, is the mask if the caller has it already."""
    return run_load(spark, root, history_request(WEATHER, start, end), cells=cells)


def weather_forecast_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          days: int | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Forecast weather facts of the masked grid for ``days`` days from ``as_of``."""
    return run_load(spark, root, forecast_request(WEATHER, as_of, days), cells=cells)


def air_quality_history_load(spark: SparkSession, root: str, start=DEFAULT_HISTORY_WINDOW.start,
                             end=DEFAULT_HISTORY_WINDOW.end, cells: DataFrame | None = None) -> DataFrame:
    """Observed air-quality facts of the masked grid for a local-date window."""
    return run_load(spark, root, history_request(AIR_QUALITY, start, end), cells=cells)


def air_quality_forecast_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              days: int | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Forecast air-quality facts of the masked grid (horizon capped at 7 days)."""
    return run_load(spark, root, forecast_request(AIR_QUALITY, as_of, days), cells=cells)


def hourly_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every landed air-quality response as typed hourly rows, with data_type and landed_at.

    Responses whose arrays do not fit their axis yield nothing and are counted."""
    vars_ = source_variables(spark, root, AIR_QUALITY)
    return flatten_responses(count_mismatched(responses(spark, root, AIR_QUALITY), len(vars_)), vars_)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """The flattened weather rows of all landed responses as one frame; responses
    whose arrays do not fit their axis yield nothing and are counted."""
    vars_ = source_variables(spark, root, WEATHER)
    return flatten_responses(count_mismatched(responses(spark, root, WEATHER), len(vars_)), vars_,
                             keep=("data_type",))


def lineage_stamp(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Flattened air-quality rows with the four run-constant lineage columns appended."""
    rows = hourly_flatten(spark, root).drop("data_type", "landed_at")
    return run.stamp(rows, AIR_QUALITY, HISTORICAL)


def schema_conform(spark: SparkSession, root: str, source: str = WEATHER) -> DataFrame:
    """The ordered, typed fact schema generated from the variable list."""
    return schema_rows(read_table(spark, root, "variable_catalog"), source)


def dataset_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Accumulated air-quality extract rows read with a declared schema."""
    vars_ = source_variables(spark, root, AIR_QUALITY)
    return read_extracts(spark, table_path(root, "aq_extracts"), vars_)


def measurements_nan_to_null(df: DataFrame, vars_: list[Variable]) -> DataFrame:
    names = {v.name for v in vars_}
    return df.select(*[nan_to_null(F.col(c)).cast(t).alias(c) if c in names else F.col(c)
                       for c, t in df.dtypes])


def nan_to_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with NaN measurements turned into NULL."""
    vars_ = source_variables(spark, root, AIR_QUALITY)
    return measurements_nan_to_null(dataset_csv_scan(spark, root), vars_)


def postal_tsv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Postal points with text pincodes, rows lacking a coordinate dropped."""
    return read_postal_points(spark, table_path(root, "postal_points"))


def union_old_new(spark: SparkSession, root: str) -> DataFrame:
    """Stored extract rows followed by freshly flattened rows, aligned by column name."""
    old = dataset_csv_scan(spark, root)
    new = hourly_flatten(spark, root)
    return old.unionByName(new, allowMissingColumns=True)


def mismatch_report(spark: SparkSession, root: str, source: str = AIR_QUALITY) -> DataFrame:
    """Landed responses whose arrays do not fit their time axis."""
    vars_ = source_variables(spark, root, source)
    return mismatched_responses(responses(spark, root, source), len(vars_))
