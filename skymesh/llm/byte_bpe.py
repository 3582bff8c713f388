"""Byte-level BPE: texts to token ids and back, from a table of ranks."""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .batches import slices
from .pieces import column_ids
from .token_cache import SPLIT, TokenCache, kept


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ids: a line each, the token in base 64.  Without ``path``, a file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def perfect_hash(ranks: dict[bytes, int]) -> dict:
    """A minimal perfect hash of the tokens: as many places as tokens, one token in each.

    A token's hash gives its bucket and a place; all tokens of a bucket are moved by
    the bucket's shift.  Large buckets look for a shift first, and those with one token take
    the places that are left.
    """
    size, n_buckets = len(ranks), 2 * len(ranks) // 3 + 1
    for seed in count():
        buckets = defaultdict(list)
        for token in ranks:
            value = xxh64_intdigest(token, seed)
            buckets[value % n_buckets].append(((value >> 32) % size, token))
        if all(len({place for place, _ in bucket}) == len(bucket) for bucket in buckets.values()):
            break
    tokens, shifts = [None] * size, [0] * n_buckets
    order = sorted(buckets, key=lambda b: -len(buckets[b]))
    start = 0
    for b in order:
        if len(buckets[b]) == 1:
            break
        start += 1  # shifts spread out, so that places fill evenly
        shifts[b] = next(s for s in range(start, start + size)
                         if all(tokens[(place + s) % size] is None for place, _ in buckets[b]))
        for place, token in buckets[b]:
            tokens[(place + shifts[b]) % size] = token
    free = (i for i, token in enumerate(tokens) if token is None)
    for b in order:
        if len(buckets[b]) == 1:
            [(place, token)] = buckets[b]
            at = next(free)
            shifts[b], tokens[at] = (at - place) % size, token
    return {"seed": seed, "shifts": shifts, "tokens": tokens, "ids": [ranks[token] for token in tokens]}


def rank_lookup(table: dict) -> Callable[[bytes], int | None]:
    """Function from bytes to their id, or None where they are no token."""
    seed, shifts, tokens, ids = table["seed"], table["shifts"], table["tokens"], table["ids"]
    size, n_buckets = len(tokens), len(shifts)

    def rank(word: bytes) -> int | None:
        value = xxh64_intdigest(word, seed)
        at = ((value >> 32) + shifts[value % n_buckets]) % size
        return ids[at] if tokens[at] == word else None

    return rank


def merge_bytes(word: bytes, ranks: Mapping[bytes, int | None]) -> list[int]:
    """Ids of a word that is no token: neighbours merge in order of rank, then from the left.

    Parts are linked by where the next one begins.  The heap keeps pairs by rank; one whose
    parts have merged with others since is passed over when its turn comes.
    """
    size = len(word)
    after = [*range(1, size + 1), size]
    before = [*range(-1, size)]
    ids = {}
    pairs = [(r, i, i + 2) for i in range(size - 1) if (r := ranks[word[i:i + 2]]) is not None]
    heapify(pairs)
    while pairs:
        merged, left, end = heappop(pairs)
        right = after[left]
        if not right or right == size or after[right] != end:
            continue
        after[left], after[right], ids[left] = end, 0, merged
        before[end] = left
        if end < size and (r := ranks[word[left:after[end]]]) is not None:
            heappush(pairs, (r, left, after[end]))
        if left and (r := ranks[word[before[left]:end]]) is not None:
            heappush(pairs, (r, before[left], end))
    found, start = [], 0
    while start < size:
        found.append(ids[start] if start in ids else ranks[word[start:start + 1]])
        start = after[start]
    return found


def piece_ids(table: dict, pattern: str) -> TokenCache:
    """Ids, four bytes each, by piece of UTF-8 text; pieces, words and parts of words are remembered."""
    ranks, split = TokenCache(rank_lookup(table)), regex.compile(pattern).findall

    def word_ids(word: str) -> bytes:
        whole = ranks.compute(data := word.encode())
        return array("I", merge_bytes(data, ranks) if whole is None else [whole]).tobytes()

    words = TokenCache(word_ids)
    return TokenCache(lambda piece: b"".join([words[word] for word in split(piece.decode())]))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int] | None = None, pattern: str = SPLIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` of every row: the token ids of its whole text, special strings being plain text.

    ``ranks`` must hold every single byte.  ``pattern`` splits a text into the words that are
    encoded separately; it must keep a single space with the word after it.  A word in the
    vocabulary is found by a perfect hash, any other is merged from its bytes.  A NULL or
    empty text has no ids; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"table": perfect_hash(ranks or read_ranks())})

    def work(batches):
        encode = kept(shared, "encode", lambda: piece_ids(shared.value["table"], pattern))
        for batch in slices(batches):
            ids, ends = column_ids(batch.column("text"), encode)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))],
                ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias(
        "text")).mapInArrow(work, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``(doc_id, ids, text)``: the bytes that each row's ids stand for."""
    ranks = ranks or read_ranks()
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def work(batches):
        vocabulary = pa.array(shared.value, pa.binary())
        for batch in slices(batches, "ids"):
            lists = batch.column("ids")
            found = vocabulary.take(lists.flatten())
            # The tokens lie behind one another in memory: a text is a stretch of them.
            ends = np.frombuffer(found.buffers()[1], np.int32)[np.append(0, np.cumsum(lists.value_lengths()))]
            texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids array<int>, text binary")
