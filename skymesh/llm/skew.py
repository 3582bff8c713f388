"""Joins in which a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one part in so many of all rows is shared between tasks.
SHARES = 10_000


def join_common_keys(rows: DataFrame, table: DataFrame, on: list[str], spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, in which no key fills a task.

    ``table`` has one row per key, whose column ``n`` says how many of ``rows`` have
    it; it is read three times, so it should be checkpointed.  A common key's rows are
    dealt by ``spread_by`` into shares, each of which meets its own copy of the
    table's row.  Fewer than ``SHARES`` keys can be that common, whatever the size
    of the tables, so their list is broadcast.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    shares = F.ceil(F.col("n") * SHARES / F.lit(max(total, 1))).cast("int")
    common = table.select(*on, shares.alias("shares")).where("shares > 1")
    dealt = rows.join(F.broadcast(common), on, "left").withColumn(
        "share", F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("shares")), F.lit(0)).cast("int")).drop("shares")
    copies = table.withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return dealt.join(copies, [*on, "share"]).drop("share")
