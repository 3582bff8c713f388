"""Byte-level BPE against the tokenizer library, and back to the text."""

import os
import random

import pytest
import tiktoken

from skymesh.llm import byte_bpe
from skymesh.llm.token_cache import SPLIT

#: Parts of random texts made up for the test: blanks of every kind around words, marks and special strings.
PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "　", "\x1c", "\x85", "a", "word", "It's", "'s", "é",
         "中文", "“q”", "12", "³", ".", "?!", "<|endoftext|>", "👍🏽", "́", "unheardofword", "aaaaaaaaaaaaaaa"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_every_token_has_a_place_of_its_own(ranks):
    table = byte_bpe.perfect_hash(ranks)
    assert len(table["tokens"]) == len(ranks) and set(table["tokens"]) == set(ranks)
    rank = byte_bpe.rank_lookup(table)
    assert all(rank(token) == i for token, i in ranks.items())
    assert rank(b"unheardofword") is None and rank(b"") is None


@pytest.mark.parametrize("source", ["made", "odd"])
def test_ids_are_the_librarys_and_decode_to_the_text(spark, odd_root, ranks, source):
    draw = random.Random(6)
    texts = [None, "", "w " * 40_000, "x" * 3000] + ["".join(draw.choices(PARTS, k=draw.randrange(15))) for _ in range(4000)]
    docs = (spark.read.parquet(os.path.join(odd_root, "documents.parquet")) if source == "odd" else
            spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    expected = sorted(((key, text.encode(), library.encode_ordinary(text)) for key, text in rows), key=repr)
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert sorted(((r.doc_id, bytes(r.text), r.ids) for r in found), key=repr) == expected
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0))).count() == 0
