"""The commands that write: combined loads, the location dimension, extracts and backfills.

Each command takes the data folder it reads and a store folder it writes to;
the store holds one Parquet table per source, the location dimension, the
run log and the CSV exports.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymesh.functions.periods import (DEFAULT_HISTORY_LAG_DAYS, DEFAULT_HISTORY_SPAN_DAYS,
                                       month_chunks, trailing_window)
from skymesh.functions.timefns import as_date
from skymesh.operators import quality
from skymesh.operators.grid import CELLS_PER_REQUEST, DEFAULT_GRID, GridSpec
from skymesh.operators.joins import bounded_by_grid
from skymesh.operators.lineage import RunContext
from skymesh.plans.extract_jobs import HISTORICAL_RANGE, done_chunks, pending_chunks
from skymesh.plans.geo_jobs import Geography, GridGeography
from skymesh.plans.ingest_jobs import (DEFAULT_AS_OF, DEFAULT_RUN, LoadRequest, forecast_request,
                                       history_request, load_facts, report_mismatches,
                                       requested_responses, responses, source_variables,
                                       warn_of_mismatches)
from skymesh.session import new_run_dir, work_root
from skymesh.sinks.csv import read_csv, write_csv_replacing
from skymesh.sinks.runlog import RunEntry, append_run_log
from skymesh.sinks.store import accumulate_dataset, store_dimension, table_exists, upsert_facts
from skymesh.sources.catalog import AIR_QUALITY, SOURCES, WEATHER, fact_schema
from skymesh.sources.tables import read_table

log = logging.getLogger(__name__)


OUTCOME_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
])
EXTRACT_ROW_COLUMNS = ("source", "cell_id", "valid_time", "data_type", "inserted_at", "n_values")
HISTORICAL_CHUNK_MONTHS = 2


@dataclass
class Store:
    """Folder layout of the written tables."""
    root: str

    def facts(self, source: str) -> str:
        return f"{self.root}/facts/{source}"

    def dataset(self, source: str) -> str:
        return f"{self.root}/datasets/{source}"

    @property
    def dimension(self) -> str:
        return f"{self.root}/grid_master"

    @property
    def dimension_csv(self) -> str:
        return f"{self.root}/exports/grid_master_csv"

    @property
    def run_log(self) -> str:
        return f"{self.root}/etl_run_log"

    def export(self, name: str) -> str:
        return f"{self.root}/exports/{name}"


@dataclass
class Outcome:
    source: str
    phase: str
    window_start: dt.date
    window_end: dt.date | None
    rows_written: int
    status: str
    error: str | None = None
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    finished_at: dt.datetime | None = None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def check_batch(batch: DataFrame, source: str, dimension: DataFrame,
                spec: GridSpec = DEFAULT_GRID) -> tuple[int, list[str]]:
    """The batch's row count and the names of the checks it fails.

    Row-level checks and the count share one scan; duplicate keys take one
    aggregation, run only when the batch has rows."""
    counts = quality.violation_summary(batch, quality.RULES[source],
                                       bounded_by_grid(dimension, spec))
    n = counts.pop("rows")
    if n == 0:
        return 0, []
    failed = [name for name, bad in counts.items() if bad]
    if quality.has_rows(quality.duplicate_keys(batch)):
        failed.append("check_primary_key")
    return n, sorted(failed)


@dataclass
class Loader:
    """What the batches of one run share: where they come from, go to and who they are.

    ``into_dataset`` merges batches into the source's accumulated dataset, where
    per key the latest run's row stays and nothing is checked; otherwise they are checked
    and upserted into its fact table.  ``landed`` names the landed responses of a
    source that are not in the data folder.
    """
    spark: SparkSession
    root: str
    store: Store
    run: RunContext
    cells: DataFrame
    spec: GridSpec = DEFAULT_GRID
    dimension: DataFrame | None = None
    into_dataset: bool = False
    landed: dict[str, str] = field(default_factory=dict)

    def load(self, request: LoadRequest) -> Outcome:
        """Load and store one source and phase; never raises for bad data."""
        started, source = _now(), request.source
        vars_ = source_variables(self.spark, self.root, source)
        raw = (self.spark.read.parquet(self.landed[source]) if source in self.landed
               else responses(self.spark, self.root, source))
        counter = Observation()
        # The batch is counted, checked and then written: checkpoint it once.
        batch = load_facts(raw, vars_, self.cells, request, self.run, self.spec, counter).checkpoint()
        failed = []
        if self.into_dataset:
            n = batch.count()
        else:
            n, failed = check_batch(batch, source, self.dimension, self.spec)
        if n == 0:  # Spark may have read nothing, and then counted nothing
            report_mismatches(requested_responses(raw, request), vars_, source)
            return outcome_of(request, "skipped", started)
        warn_of_mismatches(counter.get["mismatched"], source)
        if failed:
            return outcome_of(request, "failed", started, error="failed " + ", ".join(failed))
        if self.into_dataset:
            accumulate_dataset(self.spark, batch, self.store.dataset(source))
        else:
            upsert_facts(self.spark, batch, self.store.facts(source), fact_schema(vars_), check_keys=False)
        return outcome_of(request, "success", started, n)

    def load_or_skip(self, request: LoadRequest) -> Outcome:
        """``load``, or a skipped outcome with the error if the source cannot be loaded."""
        started = _now()
        try:
            return self.load(request)
        except Exception as exc:
            log.warning("skipped %s %s: %s", request.source, request.data_type, exc)
            return outcome_of(request, "skipped", started, error=str(exc))


def outcome_of(request: LoadRequest, status: str, started: dt.datetime, rows: int = 0,
               error: str | None = None) -> Outcome:
    window_end = request.window.end if request.data_type == "historical" else None
    return Outcome(request.source, request.data_type, request.window.start, window_end, rows, status,
                   error, started, _now())


def outcomes_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    return spark.createDataFrame(
        [(o.source, o.phase, o.window_start, o.window_end, int(o.rows_written), o.status)
         for o in outcomes], OUTCOME_SCHEMA)


def run_combined(spark: SparkSession, root: str, store: Store, as_of=DEFAULT_AS_OF,
                 run: RunContext | None = None, spec: GridSpec = DEFAULT_GRID,
                 weather_days: int | None = None, air_days: int | None = None,
                 dimension: DataFrame | None = None, command: str = "run",
                 history_days: int = DEFAULT_HISTORY_SPAN_DAYS, buffer: float | None = 0.0,
                 into_dataset: bool = False, landed: dict[str, str] | None = None,
                 geography: GridGeography | None = None) -> list[Outcome]:
    """History then forecast for both sources, one run-log row per source and phase.

    Each run gets an identity of its own unless ``run`` gives one.  ``buffer`` chooses
    its cells: the country's, those within so many degrees of it, or with None the whole
    box.  ``into_dataset`` and ``landed`` are those of :class:`Loader`.  A source
    that cannot be read is skipped and its error logged; the other one goes on.
    """
    work_root(spark)  # batches are checkpointed under the shared work folder
    run = run or RunContext.mint()
    geography = geography or GridGeography(Geography(spark, root), spec)
    cells = geography.cells(buffer).checkpoint()
    if dimension is None and not into_dataset:
        dimension = geography.dimension_of(cells).checkpoint()
    loader = Loader(spark, root, store, run, cells, geography.spec, dimension, into_dataset, landed or {})
    window = trailing_window(as_of, DEFAULT_HISTORY_LAG_DAYS, history_days)
    requests = [history_request(s, window.start, window.end) for s in SOURCES]
    requests += [forecast_request(WEATHER, as_of, weather_days),
                 forecast_request(AIR_QUALITY, as_of, air_days)]
    outcomes = []
    # The two sources of a phase write different tables, so their jobs run side by
    # side; every history batch finishes before any forecast batch starts.
    with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:
        for phase in (requests[:len(SOURCES)], requests[len(SOURCES):]):
            for o in pool.map(loader.load_or_skip, phase):
                append_run_log(spark, [RunEntry(o.source, o.phase, o.window_start, o.window_end,
                                                o.rows_written, o.status, o.error, o.started_at,
                                                o.finished_at or _now())],
                               store.run_log, run.insertion_id, command)
                outcomes.append(o)
    return outcomes


def _fresh_store(spark: SparkSession, name: str) -> Store:
    return Store(new_run_dir(spark, name))


def combined_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One run into a new store: the four source-and-phase outcomes."""
    return outcomes_frame(spark, run_combined(spark, root, _fresh_store(spark, "combined"),
                                              as_of))


def build_grid_master(spark: SparkSession, root: str, store: Store,
                      spec: GridSpec = DEFAULT_GRID, buffer: float | None = 0.0,
                      geography: GridGeography | None = None) -> DataFrame:
    """Build the location dimension, upsert it into the store and export it as CSV."""
    geography = geography or GridGeography(Geography(spark, root), spec)
    store_dimension(spark, geography.dimension_of(geography.cells(buffer)), geography.spec, store.dimension)
    stored = spark.read.parquet(store.dimension)
    write_csv_replacing(stored, store.dimension_csv)
    return stored


def grid_master_build(spark: SparkSession, root: str, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The stored location dimension after a build into a new store."""
    return build_grid_master(spark, root, _fresh_store(spark, "grid-master"), spec)


def run_all(spark: SparkSession, root: str, store: Store, as_of=DEFAULT_AS_OF,
            spec: GridSpec = DEFAULT_GRID, run: RunContext | None = None,
            buffer: float | None = 0.0) -> list[Outcome]:
    """Dimension first, so every fact cell has a dimension row, then the combined load."""
    geography = GridGeography(Geography(spark, root), spec)
    dimension = build_grid_master(spark, root, store, spec, buffer, geography)
    return run_combined(spark, root, store, as_of, run, spec, dimension=dimension, command="all",
                        buffer=buffer, geography=geography)


def full_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the dimension, then run the combined load against it."""
    return outcomes_frame(spark, run_all(spark, root, _fresh_store(spark, "full-refresh"), as_of))


def extract_rows(facts: DataFrame, source: str, vars_) -> DataFrame:
    """source, key, inserted_at and the number of non-NULL measurements of each row."""
    filled = sum((F.col(v.name).isNotNull().cast("int") for v in vars_), F.lit(0))
    return facts.select(F.lit(source).alias("source"), "cell_id", "valid_time", "data_type",
                        "inserted_at", filled.cast("int").alias("n_values"))


def _export_loads(spark: SparkSession, root: str, store: Store, requests: list[LoadRequest],
                  names: list[str], run: RunContext, spec: GridSpec,
                  with_dimension: bool) -> DataFrame:
    geography = GridGeography(Geography(spark, root), spec)
    cells = geography.mask.select("cell_id")
    def export(request: LoadRequest, name: str) -> DataFrame:
        vars_ = source_variables(spark, root, request.source)
        facts = load_facts(responses(spark, root, request.source), vars_, cells, request, run,
                           spec)
        path = store.export(name)
        write_csv_replacing(facts, path)
        written = read_csv(spark, path, fact_schema(vars_))
        return extract_rows(written, request.source, vars_)

    # Each source writes its own folder, so the exports run side by side.
    with ThreadPoolExecutor(max_workers=len(requests)) as pool:
        parts = list(pool.map(export, requests, names))
    if with_dimension:
        write_csv_replacing(geography.dimension, store.export("grid_master"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_extract(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                  run: RunContext = DEFAULT_RUN, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Trailing observed history per source written as CSV, one folder per source
    and window, with the dimension exported alongside."""
    w = trailing_window(as_of)
    requests = [history_request(s, w.start, w.end) for s in SOURCES]
    names = [f"{s}_{w.start:%Y%m%d}_{w.end:%Y%m%d}" for s in SOURCES]
    return _export_loads(spark, root, _fresh_store(spark, "daily"), requests, names, run, spec,
                         True)


def forecast_extract(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     weather_days: int | None = 7, air_days: int | None = 10,
                     run: RunContext = DEFAULT_RUN, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Forecast per source written as CSV, one folder per source named by issue date."""
    day = as_date(as_of)
    requests = [forecast_request(WEATHER, day, weather_days),
                forecast_request(AIR_QUALITY, day, air_days)]
    names = [f"{s}_forecast_{day:%Y%m%d}" for s in SOURCES]
    return _export_loads(spark, root, _fresh_store(spark, "forecast"), requests, names, run, spec,
                         False)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Observed weather facts written as CSV and read back with the fact schema."""
    from skymesh.plans.ingest_jobs import weather_history_load
    facts = weather_history_load(spark, root)
    path = new_run_dir(spark, "csv-export")
    write_csv_replacing(facts, path)
    return read_csv(spark, path, facts.schema)


CHUNK_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                             T.StructField("chunk_start", T.DateType()),
                             T.StructField("chunk_end", T.DateType()),
                             T.StructField("rows", T.LongType())])


def run_historical(spark: SparkSession, root: str, out: str, start=HISTORICAL_RANGE[0],
                   end=HISTORICAL_RANGE[1], months: int = HISTORICAL_CHUNK_MONTHS,
                   sources=SOURCES, run: RunContext = DEFAULT_RUN,
                   spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """History over any range in month chunks per source, resumable: the chunks written.

    Each chunk is loaded, written and recorded as done on its own, so a stop loses
    the chunk at work and no other.  Chunks that the landed run log or an earlier call
    has done are skipped.  Chunk length and start are part of the folder's name
    (``<out>/weather-2m-20240101``), so each folder holds every row once, however the
    range was cut before.
    """
    layout = f"{months}m-{as_date(start):%Y%m%d}"
    planned = month_chunks(spark, start, end, months, sources)
    # The chunk list is small (one row per source and chunk of the range).
    pending = pending_chunks(planned, done_chunks(read_table(spark, root, "run_log"))).orderBy("chunk_start").collect()
    cells = GridGeography(Geography(spark, root), spec).mask.select("cell_id").checkpoint()

    def extract(source: str) -> list[tuple]:
        vars_, raw = source_variables(spark, root, source), responses(spark, root, source)
        record, written = f"{out}/_done/{source}-{layout}", []
        done = {}
        if table_exists(spark, record, CHUNK_SCHEMA):
            for r in spark.read.schema(CHUNK_SCHEMA).parquet(record).collect():
                done[r.chunk_start] = max(r.chunk_end, done.get(r.chunk_start, r.chunk_end))
        for first, last in [(r.chunk_start, r.chunk_end) for r in pending if r.source == source]:
            if first in done and done[first] >= last:
                continue
            facts = load_facts(raw, vars_, cells, history_request(source, first, last), run, spec)
            path = f"{out}/{source}-{layout}/chunk_start={first}"
            facts.write.mode("overwrite").parquet(path)
            written.append((source, first, last, spark.read.schema(facts.schema).parquet(path).count()))
            spark.createDataFrame(written[-1:], CHUNK_SCHEMA).write.mode("append").parquet(record)
        return written

    # Sources write separate folders and done records, so they run side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        return spark.createDataFrame([row for rows in pool.map(extract, sources) for row in rows], CHUNK_SCHEMA)


def historical_extract(spark: SparkSession, root: str) -> DataFrame:
    """2024 history in two-month chunks per source, into a new output folder."""
    return run_historical(spark, root, new_run_dir(spark, "historical"))


BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.IntegerType()),
                             T.StructField("n_cells", T.IntegerType()),
                             T.StructField("rows", T.LongType()),
                             T.StructField("signature", T.StringType())])


def backfill_signature(spec: GridSpec, batch_size: int, variable_names: list[str],
                       start: dt.date, end: dt.date) -> str:
    """Identity of a backfill: box, resolution, batch size, variable list and window."""
    text = "|".join([repr(spec), str(batch_size), ",".join(variable_names), f"{start} {end}"])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def run_backfill(spark: SparkSession, root: str, out: str, start=dt.date(2024, 1, 1),
                 end=dt.date(2024, 12, 31), batch_size: int = CELLS_PER_REQUEST,
                 spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Bulk weather history for the masked grid as one Parquet partition per cell
    batch, resumable: batches recorded done with the same settings are skipped.

    Each window, grid, batch size and variable list has an output folder of its
    own, so that none replaces or doubles another's rows."""
    from skymesh.operators.grid import request_batches
    work_root(spark)
    geography = GridGeography(Geography(spark, root), spec)
    batches = request_batches(geography.mask, batch_size)
    vars_ = source_variables(spark, root, WEATHER)
    signature = backfill_signature(spec, batch_size, [v.name for v in vars_], as_date(start), as_date(end))
    done_path = f"{out}/_done"
    todo = batches
    if table_exists(spark, done_path):
        done = (spark.read.schema(BATCH_SCHEMA).parquet(done_path)
                .where(F.col("signature") == signature).select("batch_id"))
        todo = batches.join(done, "batch_id", "left_anti")
    todo = todo.checkpoint()
    facts = load_facts(responses(spark, root, WEATHER), vars_, todo.select("cell_id"),
                       history_request(WEATHER, start, end), DEFAULT_RUN, spec)
    rows = facts.drop("data_type", "pipeline_run_id", "insertion_id", "inserted_at").join(
        bounded_by_grid(todo.select("cell_id", "batch_id"), spec), "cell_id")
    path = f"{out}/weather-{signature}"
    (rows.repartition("batch_id", F.pmod("cell_id", F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    per_batch = todo.groupBy("batch_id").agg(F.count("*").cast("int").alias("n_cells"))
    if table_exists(spark, path):
        counts = spark.read.parquet(path).groupBy("batch_id").agg(F.count("*").alias("rows"))
        per_batch = per_batch.join(counts.join(todo.select("batch_id").distinct(), "batch_id",
                                               "left_semi"), "batch_id", "left")
    else:
        per_batch = per_batch.withColumn("rows", F.lit(None).cast("long"))
    report = per_batch.select("batch_id", "n_cells",
                              F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                              F.lit(signature).alias("signature")).checkpoint()
    report.write.mode("append").parquet(done_path)
    return report.drop("signature")


def parquet_backfill(spark: SparkSession, root: str) -> DataFrame:
    """A full 2024 weather backfill into a new output folder: one row per batch written."""
    return run_backfill(spark, root, new_run_dir(spark, "backfill"))


def run_log_append(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   run: RunContext = DEFAULT_RUN) -> DataFrame:
    """A combined run logged after the landed run log: the four appended rows."""
    from skymesh.sinks.runlog import RUN_LOG_SCHEMA
    store = _fresh_store(spark, "run-log")
    landed = read_table(spark, root, "run_log", RUN_LOG_SCHEMA)
    landed.write.parquet(store.run_log)
    before = landed.agg(F.max("run_id")).first()[0] or 0
    run_combined(spark, root, store, as_of, run)
    return (spark.read.schema(RUN_LOG_SCHEMA).parquet(store.run_log)
            .where(F.col("run_id") > F.lit(before)))


def incremental_upsert_stream(spark: SparkSession, root: str,
                              spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Landed air-quality responses streamed into a fact table in a new store."""
    from skymesh.streaming.upsert_stream import read_stream_table, run_upsert_stream
    vars_ = source_variables(spark, root, AIR_QUALITY)
    cells = GridGeography(Geography(spark, root), spec).mask.select("cell_id")
    store = _fresh_store(spark, "stream")
    # As a pattern the path stands for one file as well as for a folder of them.
    landed = f"{root.rstrip('/')}/{{air_responses.parquet}}"
    table = store.facts(AIR_QUALITY)
    run_upsert_stream(spark, landed, responses(spark, root, AIR_QUALITY).schema, vars_, AIR_QUALITY, cells,
                      table, f"{store.root}/_checkpoint", spec)
    return read_stream_table(spark, table, vars_)
