"""Ranks of all rows by a radix sort whose every pass is one evenly dealt shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that one task sorts together, as powers of two: a thousandth of all, within these bounds.
LEAST_BLOCK, LARGEST_BLOCK = 10, 20


def radix_ranks(rows: DataFrame, keys: list[str], digit_bits: int = 11) -> DataFrame:
    """``rows`` with ``place``: their position, from 0, in ascending order of ``keys``.

    Keys are whole numbers from 0 on, the most significant first.  Passes go from the
    last digit to the first.  A pass counts the digits of every block, turns the counts into
    offsets over all blocks, and sends each row to its digit's offset plus the number of
    equal digits before it in its block, which keeps the order of earlier passes.  Places
    are even, so no digit, however common, fills a task.  Rows equal in all keys
    keep the order they are read in.

    Each pass is checkpointed; a lost executor costs the pass at work.  Offsets take a row for
    each digit and block.
    """
    most = rows.agg(F.count("*").alias("rows"), *[F.max(k).alias(k) for k in keys]).first()
    block = min(LARGEST_BLOCK, max(LEAST_BLOCK, (most["rows"] // 1000).bit_length()))
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    for key in reversed(keys):
        for shift in range(0, max(1, (most[key] or 0).bit_length()), digit_bits):
            rows = counting_pass(rows, F.shiftright(key, shift).bitwiseAND((1 << digit_bits) - 1), block).checkpoint()
    return rows


def counting_pass(rows: DataFrame, digit: Column, block_bits: int) -> DataFrame:
    """One stable counting sort of ``rows`` by ``digit``; ``place`` is the order before and after."""
    columns = [c for c in rows.columns if c != "place"]
    rows = rows.withColumns({"digit": digit, "block": F.shiftright("place", block_bits)})
    sizes = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # The window without a key sees one row for each digit.
    digits = sizes.groupBy("digit").agg(F.sum("n").alias("n")).select(
        "digit", F.coalesce(F.sum("n").over(earlier.orderBy("digit")), F.lit(0)).alias("smaller"))
    offsets = sizes.withColumn("same", F.coalesce(
        F.sum("n").over(earlier.partitionBy("digit").orderBy("block")), F.lit(0))).join(
        F.broadcast(digits), "digit").select("digit", "block", (F.col("smaller") + F.col("same")).alias("offset"))
    nth = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
    return rows.withColumn("nth", nth).join(offsets, ["digit", "block"]).select(
        *columns, (F.col("offset") + F.col("nth") - 1).alias("place"))
