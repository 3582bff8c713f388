"""CSV exports with a header line, replaced only once the new output is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skymesh.sources.extracts import CSV_TIMESTAMP_FORMAT
from skymesh.sinks.replace import replace_output

_OPTIONS = {"header": "true", "timestampFormat": CSV_TIMESTAMP_FORMAT, "nanValue": "NaN",
            "nullValue": "", "emptyValue": '""',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_OPTIONS).option("mode", "FAILFAST").csv(path)


def write_csv_replacing(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header at ``path``, replacing earlier output once it is complete."""
    replace_output(df.sparkSession, path, lambda fresh: df.write.options(**_OPTIONS).csv(fresh))
