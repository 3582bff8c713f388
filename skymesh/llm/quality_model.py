"""Document quality by votes of the most similar labelled documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices

PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
KINDS = 40
LONGEST_WORD = 24
SIZES = 32
SHAPES = KINDS * KINDS + LONGEST_WORD + SIZES + 2
WORDS = 1024
#: Share of a text's words beside its shape.
WORD_WEIGHT = 0.02


def _kinds() -> bytes:
    """Byte to kind: small letters and non-ASCII, capitals, digits, space, line end, each mark."""
    table = bytearray([KINDS - 1]) * 256
    table[128:] = bytes([1]) * 128
    for kind, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                    b"0123456789", b" ", b"\n", *[bytes([c]) for c in PUNCTUATION]], 1):
        for member in members:
            table[member] = kind
    return bytes(table)


KIND_OF = _kinds()


def term_vector(text: bytes | None) -> np.ndarray:
    """Shares of a text's terms, square-rooted.

    Terms are pairs of neighbouring character kinds, word lengths, words that
    repeat the one before or any earlier one, the magnitude of the text's size, and
    the text's different words, hashed.
    """
    text = text or b""
    terms = np.zeros(SHAPES, np.float32)
    kinds = np.frombuffer(text.translate(KIND_OF), np.uint8).astype(np.int64)
    if len(kinds) > 1:
        terms[:KINDS * KINDS] = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    words = text.split()
    at = KINDS * KINDS
    lengths = np.minimum(np.fromiter(map(len, words), np.int64, len(words)), LONGEST_WORD - 1)
    terms[at:at + LONGEST_WORD] = np.bincount(lengths, minlength=LONGEST_WORD)
    terms[-2] = sum(map(bytes.__eq__, words, words[1:]))
    different = set(words)
    terms[-1] = len(words) - len(different)
    terms /= max(len(kinds) - 1, 1)
    terms[at + LONGEST_WORD + min(len(text).bit_length(), SIZES - 1)] = 0.002
    hashes = np.fromiter(map(crc32, different), np.int64, len(different)) % WORDS
    held = np.bincount(hashes, minlength=WORDS) * (WORD_WEIGHT / max(len(different), 1))
    return np.sqrt(np.concatenate([terms, held]).astype(np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_space(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Latent-semantic projection of term vectors: weights by rarity, then the leading axes."""
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 0.1
    weighted = _unit(terms * rarity)
    # The leading axes of the rows are those of the terms' products, a matrix of fixed size.
    axes = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :dimensions]
    return (rarity[:, None] * axes).astype(np.float32)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int) -> np.ndarray:
    """Share of label 1 among the nearest ``known`` vectors, weighted by the cosine's fourth power."""
    cosines = vectors @ known.T
    near = np.argpartition(-cosines, min(neighbours, len(known)) - 1, axis=1)[:, :neighbours]
    weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 4
    return (weights * labels[near]).sum(axis=1) / weights.sum(axis=1)


def score_quality(docs: DataFrame, labelled: DataFrame, per_label: int = 1500, dimensions: int = 64,
                  neighbours: int = 15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: 0 to 1, higher where label 1 is likelier.

    ``labelled(doc_id, label)`` names the rows to learn from, with labels 0 and
    1.  At most ``per_label`` documents of each label, picked by a hash of their
    ids, are used, so what is broadcast has a fixed bound; every document
    is compared with every one of them.  NULL and empty texts are scored by
    their size alone.  Without any labelled document every score is 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"))

    def vectors(batches):
        for batch in slices(batches):
            rows = [term_vector(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())],
                                             ["label", "terms"])

    picked = [labelled.where(F.col("label") == label)
              .select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    rows = (texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("label", "text")
            .mapInArrow(vectors, "label int, terms binary").collect())
    if not rows:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    rows.sort()
    terms = np.stack([np.frombuffer(r.terms, np.float32) for r in rows])
    space = fit_space(terms, dimensions)
    model = spark.sparkContext.broadcast(
        (space, _unit(terms @ space), np.array([r.label for r in rows], np.float64)))

    def work(batches):
        own, known, labels = model.value
        for batch in slices(batches, limit=1 << 20):
            found = np.stack([term_vector(t) for t in batch.column("text").to_pylist()])
            scores = [vote(_unit(found[at:at + 256] @ own), known, labels, neighbours)
                      for at in range(0, len(found), 256)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.clip(np.concatenate(scores), 0, 1))],
                ["doc_id", "score"])

    return texts.mapInArrow(work, "doc_id long, score double")
