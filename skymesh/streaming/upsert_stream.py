"""Landed responses read as a file stream and upserted into a fact table.

Runs pull overlapping windows again, so late and revised values keep
arriving.  Each micro-batch is flattened, limited to the masked grid and the
two valid data types, and merged so that per fact key the row from the
latest landed response wins (ties: the response starting last).  No
watermark is used and no late row is dropped; the merge is idempotent, so a
restarted or replayed stream converges to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymesh.operators.flatten import flatten_responses
from skymesh.operators.grid import DEFAULT_GRID, GridSpec
from skymesh.operators.joins import semi_join_cells
from skymesh.operators.lineage import pipeline_id
from skymesh.sinks.store import read_facts, upsert_latest
from skymesh.sources.catalog import DATA_TYPES, LEAD_COLUMNS, Variable, fact_schema

# Hidden column of the streamed table: start of the response a row came from.
START_COLUMN = "response_start_s"
# Landed files merged at once, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def stream_table_schema(vars_: list[Variable]) -> T.StructType:
    return T.StructType(fact_schema(vars_).fields
                        + [T.StructField(START_COLUMN, T.LongType(), True)])


def landed_fact_rows(responses: DataFrame, vars_: list[Variable], source: str,
                     cells: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Fact rows of landed responses with lineage taken from the landed data:
    inserted_at is the landing time and insertion_id names it, so a replay
    writes identical rows."""
    picked = semi_join_cells(responses.where(F.col("data_type").isin(*DATA_TYPES)), cells, spec)
    rows = flatten_responses(picked, vars_, keep=("data_type", "landed_at", "start_s"))
    names = [v.name for v in vars_]
    return rows.select(
        *LEAD_COLUMNS, *names, "data_type",
        F.lit(pipeline_id(source)).alias("pipeline_run_id"),
        F.concat(F.lit("landed-"), F.unix_micros("landed_at").cast("string")).alias(
            "insertion_id"),
        F.col("landed_at").alias("inserted_at"),
        F.col("start_s").alias(START_COLUMN))


def run_upsert_stream(spark: SparkSession, landing: str, response_schema: T.StructType,
                      vars_: list[Variable], source: str, cells: DataFrame, table: str,
                      checkpoint: str, spec: GridSpec = DEFAULT_GRID,
                      files_per_batch: int = FILES_PER_BATCH) -> int:
    """Process every landed file not yet processed, then stop; returns the table's rows.

    The stream's checkpoint records which files were consumed, so a restart
    resumes where it stopped.
    """
    schema = stream_table_schema(vars_)
    stream = (spark.readStream.schema(response_schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))

    def merge(batch: DataFrame, _epoch: int) -> None:
        rows = landed_fact_rows(batch, vars_, source, cells, spec)
        upsert_latest(batch.sparkSession, rows, table, schema, ["inserted_at", START_COLUMN])

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_facts(spark, table, schema).count()


def read_stream_table(spark: SparkSession, table: str, vars_: list[Variable]) -> DataFrame:
    names = [f.name for f in fact_schema(vars_).fields]
    return read_facts(spark, table, stream_table_schema(vars_)).select(*names)
