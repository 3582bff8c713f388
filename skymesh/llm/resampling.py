"""Drawing the documents that look most like a target corpus, by hashed word features."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices
from .radix_sort import radix_ranks

#: Bytes of words, capitals made small; every other byte ends a word.  Bytes from 128 on belong to letters.
LETTERS = np.full(256, ord(" "), np.uint8)
LETTERS[48:58], LETTERS[97:123], LETTERS[128:] = range(48, 58), range(97, 123), range(128, 256)
LETTERS[65:91] = range(97, 123)
#: Longer words are hashed with their neighbours as text, one by one.
LONGEST = 255


def crc_shifts() -> np.ndarray:
    """What a CRC-32 becomes when zero bytes follow, by their number, byte of the CRC and its value.

    The CRC of joined texts is the first one's, shifted by the length of the second, xor the second's.
    """
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    shifts = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONGEST + 1):
        shifts.append(table[shifts[-1] & 255] ^ shifts[-1] >> 8)
    return np.array(shifts)


def word_features(texts: pa.StringArray, shifts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """CRC-32 of every run of one, two and three words by its first word, and each text's first word.

    Runs are joined by one space.  The second result has one more entry, the number of words.
    Runs that would leave their text are not marked; the caller knows where texts end.
    """
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    chars = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(at - at[0]), pa.py_buffer(LETTERS[chars])])
    lists = pc.ascii_split_whitespace(plain)
    words, ends = lists.flatten(), np.append(0, np.cumsum(lists.value_lengths()))
    filled = pc.greater(pc.binary_length(words), 0)
    ends = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))[ends]
    coded = words.filter(filled).dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), [w.encode() for w in coded.dictionary.to_pylist()]
    alone, after, sizes = (np.array([f(w) for w in distinct], kind)[codes] for f, kind in (
        (zlib.crc32, np.uint32), (lambda w: zlib.crc32(b" " + w), np.uint32), (len, np.int64)))
    runs = [alone]
    for more in (1, 2):
        first, last, size = runs[-1][:-1], after[more:], sizes[more:]
        near = np.minimum(size + 1, LONGEST)
        run = last.copy()
        for byte in range(4):
            run ^= shifts[near, byte, first >> np.uint32(8 * byte) & np.uint32(255)]
        for i in np.flatnonzero(size >= LONGEST):
            run[i] = zlib.crc32(b" " + distinct[codes[i + more]], int(first[i]))
        runs.append(run)
    return runs, ends


def feature_buckets(texts: pa.StringArray, shifts: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it is in, and the number of words of each text."""
    runs, ends = word_features(texts, shifts)
    words = np.diff(ends)
    owner = np.repeat(np.arange(len(texts)), words)
    inside = [np.arange(len(run))[owner[:len(run)] == owner[len(owner) - len(run):]] for run in runs]
    return (np.concatenate([run[i] % np.uint32(buckets) for run, i in zip(runs, inside)]),
            np.concatenate([owner[i] for i in inside]), words)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def work(batches):
        shifts, total = crc_shifts(), np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(feature_buckets(batch.column("text"), shifts, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, one added to each."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                     buckets: int = 10_000, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's importance weight for the corpus ``target``, and the rank of those drawn.

    A text's features are its runs of one to three words, hashed into ``buckets``.  Its
    weight adds up how much more frequent each feature's bucket is in the target than
    in all ``docs``.  Noise that depends on the id alone turns the greatest scores into a random
    sample by weight, without replacement: ``percent`` of the documents with ``least_words`` words.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, by score, then by
    id; NULL if not drawn).  A NULL text has no words.  Repeated rows are weighed and drawn
    one by one; rows without an id have noise of their own and come first among equal scores.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    wanted = target.select(F.coalesce(text_col, F.lit("")).alias("text"))
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(texts, buckets), bucket_counts(wanted, buckets)).tolist())

    def work(batches):
        shifts, gain = crc_shifts(), np.array(gains.value)
        for batch in slices(batches):
            found, owner, words = feature_buckets(batch.column("text"), shifts, buckets)
            # Sums of whole numbers below 2^53 are exact.
            weights = np.bincount(owner, gain[found], len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(np.bincount(owner, minlength=len(words))),
                 pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("double")
    weighed = (texts.mapInArrow(work, "doc_id long, n_words long, n_features long, weight long")
               .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 2.0**32)))).checkpoint())
    eligible = weighed.where(F.col("n_words") >= least_words)
    bounds = eligible.agg(F.count("*").alias("n"), F.max("score").alias("score"), F.min("doc_id").alias("doc_id")).first()
    ranked = radix_ranks(eligible.withColumns({
        "below_best": F.lit(bounds.score) - F.col("score"),
        "id_key": F.coalesce(F.col("doc_id") - F.lit(bounds.doc_id) + 1, F.lit(0))}), ["below_best", "id_key"])
    drawn = F.when(F.col("place") < bounds.n * percent // 100, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, drawn.alias("rank")).unionByName(
        weighed.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))
