"""Radix ranks and importance resampling against plain statements of both."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skymesh.llm import radix_sort, resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = "x" * 300
#: Texts made up for the test: missing, empty, tied, repeated, long words and long texts.
TEXTS = [None, "", "...", "One", "Two WORDS", "a-b_c1 Über 中文", f"near {LONG} {LONG} end", f"{LONG}y a b",
         " ".join(f"w{i * i % 97}" for i in range(9000)), *["the same words " * 8] * 4, *[f"Plain text {i} " * 7 for i in range(60)]]


@pytest.mark.parametrize("bits", [3, 11])
def test_radix_ranks(spark, monkeypatch, bits):
    monkeypatch.setattr(radix_sort, "LEAST_BLOCK", 5)
    draw = random.Random(bits)
    rows = [(draw.choice([0, 0, 0, 7, draw.randrange(3000)]), i) for i in range(1000)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "a long, b long").repartition(5)
    found = radix_sort.radix_ranks(frame, ["a", "b"], bits).select("place", "a", "b").collect()
    assert sorted(map(tuple, found)) == [(i, *row) for i, row in enumerate(sorted(rows))]
    assert radix_sort.radix_ranks(frame.limit(0), ["a", "b"]).count() == 0


def features(text):
    words = WORD.findall((text or "").encode().lower().decode())
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("source", ["made", "odd"])
def test_weights_scores_and_ranks(spark, odd_root, source):
    if source == "odd":
        docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
        target = spark.read.parquet(os.path.join(odd_root, "benchmark.parquet"))
    else:
        docs = spark.createDataFrame([(i, t, "e", "k") for i, t in enumerate(TEXTS)],
                                     "doc_id long, text string, weight string, rank string").repartition(3)
        target = spark.createDataFrame([("plain WORDS 3 plain",), (None,), ("Plain words",)], "text string")
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    rows = docs.select("doc_id", "text").collect()
    have = Counter(bucket(f) for r in rows for f in features(r.text)[1])
    want = Counter(bucket(f) for r in target.collect() for f in features(r.text)[1])
    s, t = have.total() + 10_000, want.total() + 10_000
    gain = [math.floor(1000 * math.log((want[b] + 1) * s / ((have[b] + 1) * t))) for b in range(10_000)]
    expected, eligible = [], []
    for r in rows:
        words, runs = features(r.text)
        weight = sum(gain[bucket(f)] for f in runs)
        h = int(hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((r.doc_id, len(runs), weight, score))
        if len(words) >= 20:
            eligible.append((-score, r.doc_id))
    ranks = {key: i for i, (_, key) in enumerate(sorted(eligible)[:len(eligible) * 5 // 100], 1)}
    found = resampling.draw_like_target(docs, target).collect()
    assert ranks and Counter(tuple(r)[:4] for r in found) == Counter(expected)
    assert {r.doc_id: r.rank for r in found if r.rank} == ranks
    assert resampling.draw_like_target(docs.limit(0), target.limit(0)).count() == 0
