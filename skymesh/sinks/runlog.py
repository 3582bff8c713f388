"""The append-only run log: one audit row per source and phase of a run."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymesh.sinks.store import table_exists

log = logging.getLogger(__name__)

# Errors are stored cut to this many characters.
MAX_ERROR_CHARS = 300

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("insertion_id", T.StringType()),
    T.StructField("command", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])


@dataclass
class RunEntry:
    source: str
    phase: str
    window_start: dt.date
    window_end: dt.date | None
    rows_written: int
    status: str
    error: str | None
    started_at: dt.datetime
    finished_at: dt.datetime


def append_run_log(spark: SparkSession, entries: list[RunEntry], path: str,
                   insertion_id: str, command: str) -> DataFrame | None:
    """Append ``entries`` to the log at ``path`` with run ids after the stored
    maximum, in entry order.  Rows are appended, never rewritten; a failure to
    log is reported and swallowed so that it does not fail the run.  Returns
    the appended rows, or None when logging failed."""
    try:
        top = None  # only a log that does not exist yet starts at 1
        if table_exists(spark, path, RUN_LOG_SCHEMA):
            top = spark.read.schema(RUN_LOG_SCHEMA).parquet(path).agg(F.max("run_id")).first()[0]
        base = int(top or 0)
        rows = [(base + i + 1, insertion_id, command, e.source, e.phase, e.window_start,
                 e.window_end, int(e.rows_written), e.status,
                 None if e.error is None else e.error[:MAX_ERROR_CHARS],
                 e.started_at, e.finished_at) for i, e in enumerate(entries)]
        new = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
        new.write.mode("append").parquet(path)
        return (spark.read.schema(RUN_LOG_SCHEMA).parquet(path)
                .where(F.col("run_id") > F.lit(base)).orderBy("run_id"))
    except Exception as exc:
        log.warning("could not append to the run log at %s: %s", path, exc)
        return None
