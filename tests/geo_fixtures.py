"""Small hand-made landing folders for geometry tests (all coordinates are made up)."""

from __future__ import annotations

import os

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
BOUNDARY_SCHEMA = T.StructType([
    T.StructField("polygon_id", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
])
POSTAL_COLUMNS = ("country string, pincode string, place string, state string, state_code string, "
                  "district string, admin2_code string, admin3 string, admin3_code string, "
                  "lat double, lon double, accuracy int")


def ring(*pts, close=True):
    out = [{"lon": float(x), "lat": float(y)} for x, y in pts]
    return out + [out[0]] if close else out


def write_folder(spark, folder, polygons, postal=()):
    """polygons: (id, state, district, parts) with parts as lists of rings."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(polygons), BOUNDARY_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "boundaries.parquet"))
    spark.createDataFrame(list(postal), POSTAL_COLUMNS).write.mode("overwrite").parquet(
        os.path.join(folder, "postal_points.parquet"))
    return folder


def postal_row(pincode, lat, lon, state="S"):
    return ("IN", pincode, "place", state, "01", "D", "02", "A3", "03", lat, lon, 1)
