"""Postal place points, landed as a headerless tab-separated file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column layout of the postal points file; pincode is text (leading zeros matter).
POSTAL_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("pincode", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("admin2_code", T.StringType()),
    T.StructField("admin3", T.StringType()),
    T.StructField("admin3_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("accuracy", T.IntegerType()),
])


def read_postal_points(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Postal points with ``pincode`` kept as text; rows lacking a coordinate are dropped.

    ``fmt`` is ``"tsv"`` for the headerless source file or ``"parquet"`` for a
    typed copy; by default it follows the file name.
    """
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "tsv"
    reader = spark.read.schema(POSTAL_SCHEMA)
    if fmt == "tsv":
        df = (reader.option("sep", "\t").option("header", False).option("quote", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    else:
        df = reader.format(fmt).load(path)
    return df.dropna(subset=["lat", "lon"])
