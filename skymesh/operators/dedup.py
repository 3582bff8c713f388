"""Keep one row per key: the latest delivery wins.

Implemented as a grouped ``max`` over a struct whose fields are the ordering
columns followed by the rest of the row.  Spark orders structs field by field
with NULL lowest, so the maximum is the latest row with every tie broken; the
aggregate is partial (combined map-side before the shuffle), so a key with
many deliveries never has to be gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key`` (NULL is a key value): greatest ``order`` columns, then
    the greatest remaining columns in table order.  Output keeps the column order."""
    rest = [c for c in df.columns if c not in key and c not in order]
    fields = list(order) + rest
    best = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in key else F.col("_best." + c).alias(c)
                         for c in df.columns])


def latest_delivery(df: DataFrame, key=("cell_id", "valid_time", "data_type")) -> DataFrame:
    """Latest extract row per fact key: greatest inserted_at, then insertion_id,
    then values column by column; repeated rows count once."""
    return keep_latest(df, list(key), ["inserted_at", "insertion_id"])


def latest_response_rows(rows: DataFrame, key=("cell_id", "valid_time")) -> DataFrame:
    """Per cell and hour, the row from the latest landed response (then the one
    starting last); the ordering columns landed_at and start_s are dropped."""
    kept = keep_latest(rows, list(key), ["landed_at", "start_s"])
    return kept.drop("landed_at", "start_s")
