"""Parquet-backed tables with keyed upserts.

Fact tables are partitioned by ``data_type`` and the UTC month of
``valid_time``.  Both follow from the key, so a row never changes partition,
and an upsert rewrites only the partitions its batch touches: the merged
partitions are written once, to a staging folder, and then moved into place,
so a failed merge never leaves a half-written partition and untouched
partitions are never read or written.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymesh.functions.timefns import utc_month
from skymesh.operators.dedup import keep_latest
from skymesh.operators.grid import GridSpec
from skymesh.operators.quality import duplicate_keys, has_rows
from skymesh.sinks.replace import finish_replacing, replace_output, replace_partitions
from skymesh.session import new_run_dir
from skymesh.sources.catalog import FACT_KEY


PARTITION_COLUMNS = ("data_type", "valid_month")


class DuplicateKeyError(ValueError):
    """A batch holds more than one row for a key."""


def table_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    """Whether ``path`` holds a table; with ``schema`` an empty table counts too."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        return False
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        reader.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _partitioned(df: DataFrame) -> DataFrame:
    return df.withColumn("valid_month", utc_month("valid_time"))


def read_facts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored facts with the declared schema and column order, after any merge that a stop left half done."""
    finish_replacing(spark, path)
    full = T.StructType([f for f in schema.fields]
                        + [T.StructField("valid_month", T.DateType(), True)])
    return spark.read.schema(full).parquet(path)


def touched_partitions(batch: DataFrame) -> list[str]:
    """The partitions that ``batch`` has rows for: at most one per data type and month."""
    return [row.part for row in batch.select(_partition_name().alias("part")).distinct().collect()]


def _partition_name():
    return F.concat_ws("/", *PARTITION_COLUMNS)


def _write_merged(spark: SparkSession, merged: DataFrame, path: str) -> None:
    """Write merged partitions once, beside the table, and put them in the old ones' place."""
    staged = new_run_dir(spark, "upsert-staging")
    _partitioned(merged).write.partitionBy(*PARTITION_COLUMNS).parquet(staged)
    replace_partitions(spark, path, staged, len(PARTITION_COLUMNS))


def write_facts(df: DataFrame, path: str) -> None:
    """Create (or replace) a fact table from ``df``."""
    (_partitioned(df).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(path))


def upsert_facts(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
                 key=FACT_KEY, check_keys: bool = True) -> int:
    """Insert ``batch``; on a key already stored, every column the batch carries
    replaces the stored value (even with an older ``inserted_at`` or a NULL)
    and columns the batch lacks keep their stored values.  Returns the
    table's total row count; applying the same batch again changes nothing.
    ``check_keys=False`` skips the duplicate-key check for a batch already checked.
    """
    if check_keys:
        if has_rows(batch.where(F.greatest(*[F.col(c).isNull() for c in key]))):
            raise ValueError("batch rows must have every key column filled")
        if has_rows(duplicate_keys(batch, key)):
            raise DuplicateKeyError("batch holds duplicate fact keys; deduplicate it first")
    columns = [f.name for f in schema.fields]
    missing = [c for c in batch.columns if c not in columns]
    if missing:
        raise ValueError(f"batch columns not in the table: {missing}")
    incoming = _partitioned(batch)
    if not table_exists(spark, path, schema):
        full = incoming.select(*[F.col(c) if c in batch.columns
                                 else F.lit(None).cast(schema[c].dataType).alias(c)
                                 for c in columns], "valid_month")
        full.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
        return read_facts(spark, path, schema).count()
    touched = touched_partitions(incoming)
    if not touched:
        return read_facts(spark, path, schema).count()
    stored = read_facts(spark, path, schema).where(_partition_name().isin(touched)).drop("valid_month")
    s = stored.select(*[F.col(c).alias("s_" + c) if c not in key else F.col(c) for c in columns])
    b = batch.select(*[F.col(c).alias("b_" + c) if c not in key else F.col(c)
                       for c in batch.columns], F.lit(True).alias("_in_batch"))
    joined = s.join(b, list(key), "full")
    merged = []
    for c in columns:
        if c in key:
            merged.append(F.col(c))
        elif c in batch.columns:
            merged.append(F.when(F.col("_in_batch"), F.col("b_" + c))
                          .otherwise(F.col("s_" + c)).alias(c))
        else:
            merged.append(F.col("s_" + c).alias(c))
    _write_merged(spark, joined.select(*merged), path)
    return read_facts(spark, path, schema).count()


def accumulate_dataset(spark: SparkSession, new: DataFrame, path: str,
                       key=FACT_KEY) -> int:
    """Merge ``new`` rows into the dataset at ``path``, keeping the latest row per
    key (greatest inserted_at, then insertion_id, then values; a full tie goes
    to the new row), and rewrite the dataset sorted by cell_id then valid_time.

    The merged dataset is written once, beside the old one, and then takes its place.  Returns the total row count after the merge.
    """
    columns = new.columns
    incoming = new.withColumn("_is_new", F.lit(True))
    if table_exists(spark, path, new.schema):
        stored = spark.read.schema(new.schema).parquet(path).select(*columns)
        rows = stored.withColumn("_is_new", F.lit(False)).unionByName(incoming)
    else:
        rows = incoming
    latest = keep_latest(rows, list(key), ["inserted_at", "insertion_id"]).drop("_is_new")
    ordered = (latest.repartitionByRange("cell_id", "valid_time")
               .sortWithinPartitions("cell_id", "valid_time", F.col("data_type").asc_nulls_last()))
    replace_output(spark, path, lambda fresh: ordered.write.parquet(fresh))
    return spark.read.parquet(path).count()


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).orderBy(
        "cell_id", "valid_time", F.col("data_type").asc_nulls_last())


def upsert_dimension(stored: DataFrame, new: DataFrame, key: str = "cell_id") -> DataFrame:
    """New rows replace stored rows of the same cell; stored cells absent from
    the new rows stay.  Nothing is ever deleted."""
    return stored.join(new.select(key), key, "left_anti").unionByName(new)


class GridMismatchError(ValueError):
    """The stored dimension was built on another box or resolution."""


def store_dimension(spark: SparkSession, new: DataFrame, spec: GridSpec, path: str) -> int:
    """Upsert the location dimension at ``path``, built on the grid ``spec``.

    Cell ids are positions in the grid, so another box or resolution gives them other
    meanings: the grid is recorded beside the table before its first rows, and a
    build on any other grid is refused.
    """
    record, columns = f"{path}.grid", "lat_min double, lat_max double, lon_min double, lon_max double, res double"
    if table_exists(spark, record):
        stored = GridSpec(*spark.read.schema(columns).parquet(record).first())
        if stored != spec:
            raise GridMismatchError(f"the dimension is stored for {stored}, not for {spec}")
    else:
        if table_exists(spark, path):
            raise GridMismatchError(f"the dimension at {path} has no record of its grid")
        grid = spark.createDataFrame([tuple(map(float, astuple(spec)))], columns)
        grid.write.parquet(record)
    if table_exists(spark, path):
        merged = upsert_dimension(spark.read.parquet(path), new)
        replace_output(spark, path, lambda fresh: merged.write.parquet(fresh))
    else:
        new.write.parquet(path)
    return spark.read.parquet(path).count()


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
                  order: list[str], key=FACT_KEY) -> int:
    """Merge ``batch`` so that per key the row greatest in ``order`` wins, whether
    stored or incoming (an incoming row wins a full tie).  Unlike
    :func:`upsert_facts`, a late batch never replaces a newer stored row, so the
    result does not depend on how rows were split into batches.  Only the
    partitions the batch touches are read and rewritten."""
    columns = [f.name for f in schema.fields]
    # Listed for its partitions and then merged: evaluate the batch once.
    incoming = keep_latest(batch.select(*columns), list(key), order).persist()
    try:
        return _merge_latest(spark, incoming, path, schema, order, key)
    finally:
        incoming.unpersist()


def _merge_latest(spark: SparkSession, incoming: DataFrame, path: str, schema: T.StructType,
                  order: list[str], key) -> int:
    columns = incoming.columns
    if not table_exists(spark, path, schema):
        write_facts(incoming, path)
        return read_facts(spark, path, schema).count()
    touched = touched_partitions(_partitioned(incoming))
    if not touched:
        return read_facts(spark, path, schema).count()
    stored = read_facts(spark, path, schema).where(_partition_name().isin(touched)).select(*columns)
    rows = (stored.withColumn("_is_new", F.lit(False))
            .unionByName(incoming.withColumn("_is_new", F.lit(True))))
    merged = keep_latest(rows, list(key), list(order) + ["_is_new"]).drop("_is_new")
    _write_merged(spark, merged, path)
    return read_facts(spark, path, schema).count()
