"""Fixity audit of web-archive replicas by hash trees over offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE = ["archive", "node"]


def record_digests(records: DataFrame) -> DataFrame:
    """``(archive, offset, length, digest)`` of ``records(archive, offset, content)``, repeats once.

    A NULL content counts as empty, a NULL archive as the archive named "".
    Records without an offset have no place in a tree and are left out.
    """
    content = F.coalesce(F.col("content"), F.lit(b""))
    return (records.where("offset IS NOT NULL").select(
        F.coalesce("archive", F.lit("")).alias("archive"), F.col("offset").cast("long").alias("offset"),
        F.octet_length(content).alias("length"), F.sha2(content, 256).alias("digest")).distinct())


def _parents(children: DataFrame, fanout: int) -> DataFrame:
    """One node for ``fanout`` neighbouring nodes, hashed in their order."""
    return _hashed(children.select(
        "archive", F.floor(F.col("node") / fanout).cast("long").alias("node"),
        F.col("node").alias("place"), F.col("digest")))


def _hashed(parts: DataFrame) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("place", "digest")))
    return parts.groupBy(*NODE).agg(F.sha2(F.array_join(F.transform(
        ordered, lambda x: F.concat_ws(":", x["place"].cast("string"), x["digest"])), ","), 256
        ).alias("digest"))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that only one side has."""
    return (left.withColumnRenamed("digest", "a").join(right.withColumnRenamed("digest", "b"), NODE, "full")
            .where(~F.col("a").eqNullSafe(F.col("b"))).select(*NODE))


def audit_replicas(primary: DataFrame, replica: DataFrame, span: int = 1 << 16,
                   fanout: int = 16) -> DataFrame:
    """Records in which two replicas differ: ``(archive, offset, problem, length, digest, found_digest)``.

    Both inputs have columns ``archive``, ``offset`` (of the record in its
    archive) and ``content`` (the record's bytes).  Each replica's records are
    hashed where they lie.  A leaf covers ``span`` bytes of an archive, a node
    above it ``fanout`` neighbours, up to one root for an archive.  Roots are
    compared first; a level further down only the children of differing nodes
    are, so sound archives cost one comparison each.

    ``problem`` is ``changed``, ``missing`` (only in the primary) or ``extra``
    (only in the replica).  ``length`` is the primary's, or the replica's for an
    extra record.  Equal replicas and empty tables give no rows.
    """
    sides = [record_digests(side).checkpoint() for side in (primary, replica)]
    furthest = sides[0].union(sides[1]).agg(F.max("offset")).first()[0] or 0
    leaf = F.floor(F.col("offset") / span).cast("long")
    levels = [[_hashed(side.select("archive", leaf.alias("node"), F.col("offset").alias("place"), "digest"))
               for side in sides]]
    width = furthest // span
    while width:
        width //= fanout
        levels.append([_parents(side, fanout) for side in levels[-1]])
    suspects = _differing(*levels.pop()).checkpoint()
    for level in reversed(levels):
        above = suspects.withColumnRenamed("node", "parent")
        children = [side.withColumn("parent", F.floor(F.col("node") / fanout).cast("long"))
                    .join(above, ["archive", "parent"], "left_semi").drop("parent") for side in level]
        suspects = _differing(*children).checkpoint()
    first, second = [side.withColumn("node", leaf).join(suspects, NODE, "left_semi").drop("node")
                     for side in sides]
    second = second.select("archive", "offset", F.col("length").alias("found_length"),
                           F.col("digest").alias("found_digest"))
    return (first.join(second, ["archive", "offset"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("found_digest")))
            .select("archive", "offset",
                    F.when(F.col("digest").isNull(), "extra").when(F.col("found_digest").isNull(), "missing")
                    .otherwise("changed").alias("problem"),
                    F.coalesce("length", "found_length").alias("length"), "digest", "found_digest"))
