"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .batches import slices
from .components import connected_components

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words are what white space separates, and every run of
    ``shingle`` words is hashed (a shorter text as a whole).  A bit is set if
    more than half of the hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1:]
    spans = zip(starts[:len(last)].tolist(), last.tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", len(last))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree under at least one.

    Bit ``i`` gets a non-zero vector of ``radius + 1`` binary digits.  A mask
    keeps the bits whose vector has odd overlap with the mask's number.  The
    vectors of at most ``radius`` differing bits leave some number with even
    overlap to all of them, so that number's mask keeps none of these bits.
    """
    tables = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % tables + 1) & v).bit_count() % 2)
            for v in range(1, tables + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def document_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every whole text."""
    def work(batches):
        for batch in slices(batches):
            prints = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text")
                       ).mapInArrow(work, "doc_id long, fp long")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``radius`` (1 or 2) bits.

    ``prints`` has one row per distinct ``fp`` with a node ``id``.  Fingerprints
    that share a covering bucket with another become candidates.  Two of them
    are within two bits exactly if some value is at most one bit from both, so
    each candidate is filed under itself and its one-bit neighbours among the
    bits that its mask leaves open.  At most 65 fingerprints meet under one
    value, however many share a bucket, and no pairs are enumerated.  For a
    radius of one, only the fingerprint that equals the value links to the others.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(masks)]))
    filed = prints.select("id", "fp", tables.alias("t")).select("id", "fp", "t.table", "t.key")
    crowded = filed.groupBy("table", "key").count().where("count > 1").drop("count")
    flips = F.array(*[
        F.array(F.lit(0).cast("long"),
                *[F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1])
        for m in masks])
    spots = (filed.join(crowded, ["table", "key"])
             .groupBy("id", "fp").agg(F.collect_set("table").alias("tables"))
             .select("id", "fp", F.explode(F.array_distinct(F.flatten(
                 F.transform("tables", lambda t: F.get(flips, t))))).alias("flip"))
             .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("spot")))
    centre = F.min("id") if radius == 2 else F.min(F.when(F.col("flip") == 0, F.col("id")))
    met = spots.agg(F.collect_set("id").alias("ids"), centre.alias("b")).where("size(ids) > 1 AND b IS NOT NULL")
    return met.select(F.explode("ids").alias("a"), "b").where("a != b")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the least id reachable over links.  NULL and empty texts
    have fingerprint zero and link like any other.  Repeated rows give repeated
    results.  A row with a NULL id gets the component of its fingerprint (NULL
    if no row with an id has it) and carries no links itself.
    """
    prints = document_fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.where("id IS NOT NULL"), radius))
    labels = (distinct.join(roots, distinct.id == roots.node, "left")
              .select("fp", F.coalesce("root", "id").alias("component_id")))
    return prints.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
