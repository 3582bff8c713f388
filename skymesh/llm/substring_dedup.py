"""Removal of passages that an earlier document already has, word for word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from .batches import repeat_ids, slices
from .skew import join_common_keys

#: Odd multipliers of the two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: Runs that a task remembers to recognise them in its later documents.
REMEMBERED = 300_000
#: Compressed texts that are worked on at a time.
PACKED_BYTES = 1 << 20
FOUND = "doc_id long, at int, n int"
#: Words whose hash is compared to choose a window's anchor.
ANCHOR_WORDS = 5


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def rabin_karp(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """Polynomial hash, modulo 2^64, of every run of ``size`` words."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for shift in range(size):
        total *= np.uint64(base)
        total += words[shift:shift + count]
    return total


def window_anchors(words: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` words, the least hash of a short run inside it.

    Equal windows have equal anchors, and neighbouring windows mostly share
    theirs, so a text has far fewer anchors than windows.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    least, width = rabin_karp(words, ANCHOR_WORDS, BASES[0]), 1
    while width < size - ANCHOR_WORDS + 1:
        step = min(width, size - ANCHOR_WORDS + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _compressed(batches):
    """Texts are shuffled compressed; each is unpacked where it is used."""
    pack = ZstdCompressor(level=3).compress
    for batch in slices(batches):
        texts = [pack(t or b"") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())],
                                         ["doc_id", "text"])


def _anchors(batches, size):
    for batch in slices(batches):
        found = [np.unique(window_anchors(word_hashes(t), size)) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [repeat_ids(batch.column("doc_id"), [len(x) for x in found]),
             pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "anchor"])


def _rows(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())],
                                      list(kinds))


def _runs(batches, size):
    """Windows whose anchor another document has, as runs of neighbours that meet in one place.

    That place is the anchor, and the run holds the hashes of its windows.  The
    windows of a frequent anchor are spread: each one's place is its own hash,
    and the run holds the anchor.  Rows come in order of ``doc_id``, so a run
    that this task knows from a smaller id is settled here; it joins settled
    neighbours and holds nothing.  A run that a document repeats is one row with
    all its positions.
    """
    unpack = ZstdDecompressor().decompress
    first: dict[tuple, int] = {}
    for batch in slices(batches, limit=PACKED_BYTES):
        rows = []
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
        for key, text, shared, frequent in zip(ids, texts, batch.column("anchors"), batch.column("frequent")):
            if not shared.is_valid:
                continue
            if len(first) > REMEMBERED:
                first.clear()
            words = word_hashes(unpack(text))
            own = window_anchors(words, size).view(np.int64)
            at = np.flatnonzero(np.isin(own, shared.values.to_numpy(False)))
            places, held = own[at], rabin_karp(words, size, BASES[1]).view(np.int64)[at]
            if len(frequent.values):
                spread = np.isin(places, frequent.values.to_numpy(False))
                places, held = np.where(spread, held, places), np.where(spread, places, held)
            starts = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (places[1:] != places[:-1])])
            ends, held = np.append(starts[1:], len(at)).tolist(), held.tobytes()
            settled: list[list[int]] = []
            sent: dict[tuple, list[int]] = {}
            for start, end, begin, place in zip(starts.tolist(), ends, at[starts].tolist(),
                                                places[starts].tolist()):
                run = held[8 * start:8 * end]
                if first.setdefault((place, run), key) == key:
                    sent.setdefault((place, run), []).append(begin)
                elif settled and settled[-1][1] == begin:
                    settled[-1][1] += end - start
                else:
                    settled.append([begin, begin + end - start])
            rows += [(key, begins, len(run) // 8, place, run) for (place, run), begins in sent.items()]
            rows += [(key, [begin], end - begin, key, None) for begin, end in settled]
        yield _rows(rows, doc_id=pa.int64(), begins=pa.list_(pa.int32()), n=pa.int32(), place=pa.int64(),
                    run=pa.binary())


def _seen_before(batches):
    """Runs, or single windows of them, that a smaller id has.

    Rows come in order of ``place`` and ``doc_id``; only one place is remembered at a time.
    """
    current, first = None, {}
    for batch in batches:
        found = []
        for key, begins, n, place, run in zip(*(c.to_pylist() for c in batch.columns)):
            if place != current:
                current, first = place, {}
            if run is None or first.setdefault(run, key) != key:
                found += [(key, at, n) for at in begins]
            else:
                found += [(key, at + i, 1) for i, window in enumerate(memoryview(run).cast("q"))
                          if first.setdefault(window, key) != key for at in begins]
        yield _rows(found, doc_id=pa.int64(), at=pa.int32(), n=pa.int32())


def removal_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal intervals ``[begin, end)`` that the given intervals cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    breaks = np.flatnonzero(starts[1:] > reach[:-1])
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), reach[np.r_[breaks, len(reach) - 1]].tolist()))


def _cut(batches, size):
    unpack = ZstdDecompressor().decompress
    for batch in slices(batches, limit=PACKED_BYTES):
        kept, totals, removed = [], [], []
        for text, at in zip(batch.column("text").to_pylist(), batch.column("found")):
            words = unpack(text).split()
            totals.append(len(words))
            if at.is_valid:
                starts, counts = (at.values.field(f).to_numpy(False) for f in ("at", "n"))
                for begin, end in reversed(removal_intervals(starts, starts + counts + size - 1)):
                    del words[begin:end]
            kept.append(b" ".join(words))
            removed.append(totals[-1] - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(totals, pa.int64()),
             pa.array(removed, pa.int64())], ["doc_id", "kept", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id",
                           text_col: str = "text", frequent: int = 1000) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: documents without passages seen earlier.

    A window is ``size`` consecutive words.  If a document with a smaller id has
    the same window, all its words go; overlapping windows merge into one cut.
    Windows are judged on the input, not on what other cuts leave.  The words
    that stay are joined by single spaces.

    NULL texts have no words.  Rows with a NULL id lose nothing and count for no
    other document; rows that repeat an id lose the same words if their texts agree.

    All windows are hashed.  To shuffle fewer rows than windows, a document
    first files the anchors of its windows, and Spark finds those of more than
    one document; a window with any other anchor cannot repeat.  Neighbouring
    windows with one shared anchor travel as a run and meet all equal windows.
    Each task sends a run that several of its documents have only once, and the
    windows of anchors with over ``frequent`` documents are spread by their own hashes, so a passage
    that very many documents have gathers in no single place.  128 bits of
    hashes must agree.
    """
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    texts = whole.mapInArrow(_compressed, "doc_id long, text binary")
    anchors = whole.where("doc_id IS NOT NULL").mapInArrow(
        lambda b: _anchors(b, size), "doc_id long, anchor long")
    shared = (anchors.groupBy("anchor")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
              .where("first < last")
              .select("anchor", "n", F.when(F.col("n") > frequent, F.col("anchor")).alias("frequent")).checkpoint())
    met = (join_common_keys(anchors, shared, ["anchor"], "doc_id").groupBy("doc_id")
           .agg(F.collect_set("anchor").alias("anchors"), F.collect_set("frequent").alias("frequent")))
    # The same shuffle of the texts serves this join and the last one.
    runs = (texts.join(met, "doc_id", "left").sortWithinPartitions("doc_id")
            .mapInArrow(lambda b: _runs(b, size), "doc_id long, begins array<int>, n int, place long, run binary"))
    found = (runs.repartition("place").sortWithinPartitions("place", "doc_id")
             .mapInArrow(_seen_before, FOUND)
             .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("found")))
    return (texts.join(found, "doc_id", "left")
            .mapInArrow(lambda b: _cut(b, size), "doc_id long, kept binary, n_words long, n_removed long")
            .select("doc_id", F.col("kept").cast("string").alias("text"), "n_words", "n_removed"))
