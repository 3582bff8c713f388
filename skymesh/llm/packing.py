"""Training sequences without padding: documents cut into power-of-two lengths."""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import repeat_ids, slices
from .pieces import column_ids
from .token_cache import TokenCache, byte_level_encoder, kept, tokenizer_json

def special_strings(definition: str) -> str:
    """Pattern that matches any of a tokenizer's special strings; empty if it has none."""
    return "|".join(re.escape(token["content"]) for token in json.loads(definition)["added_tokens"])


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, largest first, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, longest: int = 1024, end_id: int = 0,
                   tokenizer_path: str | None = None, keep_ids: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence; each is one piece of one document, full to the last token.

    A document's tokens, closed by ``end_id``, are cut into pieces whose lengths
    are powers of two up to ``longest`` (itself a power of two).  No sequence
    crosses documents or needs padding.  Sequences are numbered without gaps,
    the longest lengths first, so that a batch of one shape is a range of
    ``sequence_id``.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit ids; NULL unless ``keep_ids``),
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``.  A NULL or empty text gives
    the closing id alone; repeated rows give repeated sequences.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("longest must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json(tokenizer_path, "byte_bpe_50k.json")})
    closing = np.array([end_id], "<u4").tobytes()

    def work(batches):
        part, ranks = TaskContext.get().partitionId(), Counter()
        definition = shared.value["definition"]
        encode = kept(shared, "ids", lambda: TokenCache(byte_level_encoder(definition)))
        special = kept(shared, "special", lambda: special_strings(definition))
        for batch in slices(batches):
            counts, starts, lengths, pieces, sums, totals, places = [], [], [], [], [], [], []
            texts = batch.column("text")
            # A special string ends the text before it, so its document is encoded as a whole.
            whole = pc.match_substring_regex(texts, special).to_numpy(zero_copy_only=False) if special else None
            every, ends = column_ids(texts, encode, whole)
            for start, end in zip(ends.tolist(), ends[1:].tolist()):
                ids = memoryview(every[start:end].tobytes() + closing)
                cuts = binary_lengths(len(ids) // 4, longest)
                counts.append(len(cuts))
                at = 0
                for length in cuts:
                    piece = ids[4 * at:4 * (at + length)]
                    starts.append(at)
                    lengths.append(length)
                    pieces.append(bytes(piece) if keep_ids else None)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
                    places.append(ranks[length])
                    ranks[length] += 1
                    at += length
            yield pa.RecordBatch.from_arrays(
                [repeat_ids(batch.column("doc_id"), counts), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()),
                 pa.array(sums, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(np.full(len(starts), part), pa.int32()), pa.array(places, pa.int64())],
                ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "part", "place"])

    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        work, "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
              "part int, place long")
    return number_sequences(pieces.checkpoint())


def number_sequences(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a gapless ``sequence_id``, equal lengths together and the longest first.

    ``place`` counts the pieces of one ``length`` in one ``part`` (a task of the
    checkpointed job).  Only these counts are gathered: a row for each task and length.
    """
    sizes = pieces.groupBy("length", "part").count().orderBy(F.desc("length"), "part").collect()
    before = np.cumsum([0] + [row["count"] for row in sizes]).tolist()
    offsets = pieces.sparkSession.createDataFrame(
        [(row.length, row.part, n) for row, n in zip(sizes, before)], "length long, part int, before long")
    return (pieces.join(F.broadcast(offsets), ["length", "part"])
            .withColumn("sequence_id", F.col("before") + F.col("place")).drop("part", "place", "before"))
