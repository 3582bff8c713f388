"""Accumulated extract rows: one row per cell, hour and extract, as the runs wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymesh.sources.catalog import Variable, extract_schema, rename_time

# Text layout of CSV extracts: microsecond instants with their UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_extracts(spark: SparkSession, path: str, vars_: list[Variable],
                  fmt: str = "parquet") -> DataFrame:
    """Read extract rows with a declared schema (no inference) and name the hour ``valid_time``.

    Rows are neither filtered nor repaired: NaN stays NaN and NULL stays NULL.
    """
    schema = extract_schema(vars_)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = (reader.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
              .option("nanValue", "NaN").option("mode", "FAILFAST").csv(path))
    else:
        df = reader.format(fmt).load(path)
    return rename_time(df)
