"""Removal of lines that many documents share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh3_128_digest

from .batches import repeat_ids, slices
from .skew import join_common_keys

BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space, A-Z lower-cased; None if it is short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxh3_128_digest(key)


def _keys(batches, min_chars):
    for batch in slices(batches):
        found = [{k for line in (t or b"").split(b"\n") if (k := line_key(line, min_chars))}
                 for t in batch.column("text").to_pylist()]
        both = np.frombuffer(b"".join(k for keys in found for k in keys), "<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [repeat_ids(batch.column("doc_id"), [len(k) for k in found]),
             pa.array(both[:, 0]), pa.array(both[:, 1])], ["doc_id", "k1", "k2"])


def _reassembled(batches, min_chars):
    for batch in slices(batches):
        texts, totals, dropped = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            lines = (text or b"").split(b"\n")
            totals.append(len(lines))
            if gone:
                keys = {np.array([k["k1"], k["k2"]], "<i8").tobytes() for k in gone}
                lines = [x for x in lines if line_key(x, min_chars) not in keys]
            texts.append(b"\n".join(lines))
            dropped.append(totals[-1] - len(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.binary()), pa.array(totals, pa.int64()),
             pa.array(dropped, pa.int64())], ["row", "kept", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, text, n_lines, n_dropped)``: every document without the lines it shares.

    ``row`` holds the other columns of ``docs`` unchanged, so no name can clash.

    A line that at least ``min_documents`` documents hold stays in the one with
    the least id and goes from all others, wherever it stands in them.  Lines
    compare without outer white space and case of A-Z; lines of fewer than
    ``min_chars`` characters always stay.  The rest keeps its order.

    A NULL text counts as one empty line.  A row with a NULL id keeps all its
    lines and counts for no other document.  Rows that repeat an id lose the same lines.

    Only hashes are shuffled to find the shared lines, combined before the
    shuffle; the texts are shuffled once, to meet the hashes they lose.  The
    documents of a very common line are shared between tasks.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"),
                        F.struct(*[c for c in docs.columns if c != text_col]).alias("row"))
    held = texts.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        lambda b: _keys(b, min_chars), "doc_id long, k1 long, k2 long")
    shared = (held.groupBy("k1", "k2")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
              .where((F.col("first") < F.col("last")) & (F.col("n") >= min_documents))
              .select("k1", "k2", "first", "n").checkpoint())
    gone = (join_common_keys(held, shared, ["k1", "k2"], "doc_id").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set(F.struct("k1", "k2")).alias("gone")))
    result = StructType([texts.schema["row"], StructField("kept", BinaryType()),
                         StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return (texts.join(gone, "doc_id", "left")
            .mapInArrow(lambda b: _reassembled(b, min_chars), result)
            .select("row", F.col("kept").cast("string").alias("text"), "n_lines", "n_dropped"))
