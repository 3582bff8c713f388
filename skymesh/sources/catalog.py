"""The variable lists and the fact schemas generated from them.

Each source lists its hourly variables in ``variable_catalog``; the position
of a variable is its index into a landed response's ``series``.  Fact tables
are the four lead columns, the variables in catalog order and four lineage
columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEATHER = "weather"
AIR_QUALITY = "air_quality"
SOURCES = (WEATHER, AIR_QUALITY)

# Fact key: observed and forecast rows for one cell and hour are kept apart.
FACT_KEY = ("cell_id", "valid_time", "data_type")
HISTORICAL = "historical"
FORECAST = "forecast"
DATA_TYPES = (HISTORICAL, FORECAST)

LEAD_FIELDS = (
    T.StructField("cell_id", T.IntegerType(), False),
    T.StructField("src_lat", T.FloatType(), False),
    T.StructField("src_lon", T.FloatType(), False),
    T.StructField("valid_time", T.TimestampType(), False),
)
LINEAGE_FIELDS = (
    T.StructField("data_type", T.StringType(), False),
    T.StructField("pipeline_run_id", T.StringType(), False),
    T.StructField("insertion_id", T.StringType(), True),
    T.StructField("inserted_at", T.TimestampType(), False),
)
LINEAGE_COLUMNS = tuple(f.name for f in LINEAGE_FIELDS)
LEAD_COLUMNS = tuple(f.name for f in LEAD_FIELDS)


@dataclass(frozen=True)
class Variable:
    position: int
    name: str
    stored_type: str

    @property
    def spark_type(self) -> T.DataType:
        return T.ShortType() if self.stored_type == "smallint" else T.FloatType()


def variables(catalog: DataFrame, source: str) -> list[Variable]:
    """The variable list of ``source`` in position order.

    The catalog is a fixed metadata table (tens of rows); it is read to the
    driver because a fact schema must be known when the plan is built.
    """
    rows = (catalog.where(F.col("source") == source)
            .select("position", "variable", "stored_type").distinct()
            .orderBy("position").collect())
    out = [Variable(int(r["position"]), r["variable"], r["stored_type"]) for r in rows]
    if [v.position for v in out] != list(range(len(out))):
        raise ValueError(f"variable positions of {source} are not 0..n-1")
    return out


def fact_schema(vars_: list[Variable]) -> T.StructType:
    """Ordered, typed fact schema for a variable list."""
    fields = list(LEAD_FIELDS)
    fields += [T.StructField(v.name, v.spark_type, True) for v in vars_]
    fields += list(LINEAGE_FIELDS)
    return T.StructType(fields)


def extract_schema(vars_: list[Variable]) -> T.StructType:
    """Schema of flat extract files: like the fact schema, with the hour named ``time``."""
    fields = []
    for f in fact_schema(vars_).fields:
        name = "time" if f.name == "valid_time" else f.name
        fields.append(T.StructField(name, f.dataType, True))
    return T.StructType(fields)


def schema_rows(catalog: DataFrame, source: str) -> DataFrame:
    """The fact schema of ``source`` as a table: position, column_name, spark_type, nullable.

    Built from the catalog with Spark: lead columns, then each variable after
    them by its position, then lineage columns.
    """
    required = [f.name for f in LEAD_FIELDS + LINEAGE_FIELDS if not f.nullable]
    spark = catalog.sparkSession
    lead = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(LEAD_FIELDS)],
        "position int, column_name string, spark_type string, nullable boolean")
    vars_ = (catalog.where(F.col("source") == source)
             .select("position", "variable", "stored_type").distinct())
    n_lead = len(LEAD_FIELDS)
    middle = vars_.select(
        (F.col("position") + F.lit(n_lead)).cast("int").alias("position"),
        F.col("variable").alias("column_name"),
        F.when(F.col("stored_type") == "smallint", F.lit("smallint")).otherwise(F.lit("float"))
        .alias("spark_type"),
        F.lit(True).alias("nullable"))
    n_vars = len(variables(catalog, source))
    tail = spark.createDataFrame(
        [(n_lead + n_vars + i, f.name, f.dataType.simpleString(), f.nullable)
         for i, f in enumerate(LINEAGE_FIELDS)],
        "position int, column_name string, spark_type string, nullable boolean")
    rows = lead.unionByName(middle).unionByName(tail)
    return rows.withColumn("nullable", ~F.col("column_name").isin(required))


def rename_time(df: DataFrame) -> DataFrame:
    """Frames and files name the hour ``time``; stored facts call it ``valid_time``."""
    if "time" in df.columns and "valid_time" not in df.columns:
        return df.withColumnRenamed("time", "valid_time")
    return df
