"""Each corpus operator with an exact result, beside a plain Python statement of that result."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from skymesh.llm import (line_dedup, packing, pieces, quality_rules, simhash, substring_dedup, token_cache,
                         token_counts, url_filter)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string"
LONG = " ".join(f"w{i * i % 977}" for i in range(30_000))
PASSAGE = " ".join(f"common{i}" for i in range(60))
#: Texts made up for the tests: missing, empty, blank, tied, repeated and very long ones.
ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Two words"), (6, "a shared line here\nown line of six"),
    (7, "  A SHARED line here \nanother own line"), (8, "a shared line here\na shared line here\n\nshort"),
    (9, LONG), (10, LONG), (11, LONG.replace("w4 ", "w5 ", 1)), (12, PASSAGE), (13, "before " + PASSAGE + " after"),
    (14, PASSAGE.upper()), (15, "x y Über 中文 <|endoftext|> it's  3²\n\n  ok\t"),
    (15, "x y Über 中文 <|endoftext|> it's  3²\n\n  ok\t"), (16, "la la la la la la la la la la la"),
    (17, "#$%& ** | <b>\n" * 3), (18, "中文中文中文中文中文"),
    (19, "中文中文中文中文中文\n中文中"), (-3, "a shared line here"), (20, "a\n\n<|endoftext|>b  <|endoftext|> "),
]


@pytest.fixture(scope="module", params=["made", "odd", "empty"])
def docs(request, spark, odd_root):
    if request.param == "odd":
        return spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    rows = [] if request.param == "empty" else [(i, t, "en", f"s{i % 2}", "k") for i, t in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def lower(text):
    return text.encode().lower().decode()


def test_fingerprints_and_components(docs, texts):
    prints = {}
    for key, text in texts:
        words = WORD.findall(lower(text))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {key: key for key in prints}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    expected = sorted((key, f"{prints[key]:016x}", find(key)) for key, _ in texts)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected


def test_lines(docs, texts):
    strip = " \t\n\x0b\x0c\r"
    holders = defaultdict(set)
    for key, text in texts:
        for line in text.split("\n"):
            holders[lower(line.strip(strip))].add(key)
    expected = []
    for key, text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if len(x.strip(strip)) < 10 or min(holders[lower(x.strip(strip))]) == key]
        expected.append((key, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_shared_lines(docs).select("row.doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_measures(docs, texts):
    expected = []
    for key, text in texts:
        words = WORD.findall(text)
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected.append((key, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                         len(lines) - len(set(lines)), len(covered),
                         len(words) < 10 or 100 * len(covered) > 20 * len(words)))
    found = quality_rules.judge_documents(docs).select("doc_id", "m.*", "base_failed").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_passages(docs, texts, frequent):
    size, first = 13, {}
    for key, text in texts:
        words = text.encode().split()
        for i in range(len(words) - size + 1):
            run = tuple(words[i:i + size])
            first[run] = min(first.get(run, key), key)
    expected = []
    for key, text in texts:
        words = text.encode().split()
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < key
                for j in range(i, i + size)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((key, kept.decode(), len(words), len(gone)))
    cut = substring_dedup.drop_repeated_passages(docs, frequent=frequent)
    assert sorted(map(tuple, cut.collect())) == sorted(expected)


def test_token_counts(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted((key, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
                      for key, text in texts)
    assert sorted(map(tuple, token_counts.count_tokens(docs, table_size=50).collect())) == expected


def test_frequent_pieces_are_those_of_all_texts(spark):
    texts = [" ".join(f"w{(i * i + j) % 3001}" for j in range(i % 7)) + f"\nline{i % 11}  {'long' * (i % 13)}"
             for i in range(5000)]
    counts = Counter(p for t in texts for p in re.split("[ \n]", t) if len(p) <= token_counts.LONGEST_PIECE)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    as_frequent = {n: sum(other >= n for other in counts.values()) for n in set(counts.values())}
    for size in (0, 10, 500, len(counts)):
        expected = sorted(p for p, n in counts.items() if as_frequent[n] <= size)
        assert sorted(token_counts.frequent_pieces(docs, size)) == expected


def test_packed_sequences_restore_every_document(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted((key, tokenizer.encode(text, add_special_tokens=False).ids + [0]) for key, text in texts)
    rows = sorted(packing.pack_documents(docs, longest=64).collect(), key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in rows] == list(range(len(rows)))
    assert [r.length for r in rows] == sorted((r.length for r in rows), reverse=True)
    own_pieces = defaultdict(list)
    for r in rows:
        assert r.length <= 64 and r.length & r.length - 1 == 0 and r.ids_crc32 == zlib.crc32(r.ids)
        own_pieces[r.doc_id].append((r.start, r.doc_tokens, struct.unpack(f"<{r.length}I", r.ids)))
    for key, ids in expected:
        own = sorted(set(own_pieces[key]))
        assert [x for _, _, piece in own for x in piece] == ids
        assert all(total == len(ids) for _, total, _ in own)
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in expected)


def test_ids_of_cut_columns_are_the_tokenizers(spark):
    # Random texts made up for the test: blanks of every kind around words, marks and special strings.
    draw, parts = random.Random(3), [
        " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85", "a", "word", "It's", "'s", "é",
        "à", "Â", "中文", "ぁ", "“q”", "12", "³", ".", "?!", "<|endoftext|>", "<|", "👍🏽", "\u0301"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    definition = token_cache.tokenizer_json(None, "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_str(definition), token_cache.TokenCache(token_cache.byte_level_encoder(definition))
    whole = np.array(["<|endoftext|>" in t for t in texts])
    ids, ends = pieces.column_ids(pa.array(["skipped", *texts])[1:], encode, whole)
    for text, start, end, expected in zip(texts, ends, ends[1:], tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert ids[start:end].tolist() == expected.ids, text


def test_url_scores_use_every_count(spark):
    # Random URLs made up for the test, with far more contexts than repeat.
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789-", k=40))
    urls = [(word(), kind) for kind in ["good/in"] * 5000 + ["good/out"] * 5000 + ["other/in"] * 20]
    urls += [(name[:30] + word()[:10], "other/in") for name, _ in urls[::300]]
    pages = spark.createDataFrame([(i, f"http://{n}.{k}/") for i, (n, k) in enumerate(urls)], "page_id long, url string")
    rules = [url_filter.Rule("good", "/in/", True), url_filter.Rule("good", "/out/", False)]
    half = lambda name: xxh64_intdigest(name.encode(), 42) % 2
    counts, totals, kinds = Counter(), Counter(), Counter()
    for name, kind in urls:
        text = name + "/"
        for at in range(len(text) if kind.startswith("good") else 0):
            for start in range(max(0, at - 5), at + 1):
                key = half(name), kind, text[start:at]
                kinds[key] += not counts[*key, text[at]]
                counts[*key, text[at]] += 1
                totals[key] += 1

    def likelihood(name, kind):
        text, total = name + "/", 0.0
        for at, char in enumerate(text):
            chance = 1 / 256
            for start in range(at, max(0, at - 5) - 1, -1):
                key = 1 - half(name), kind, text[start:at]
                if totals[key]:
                    chance = (counts[*key, char] + kinds[key] * chance) / (totals[key] + kinds[key])
            total += math.log(chance)
        return total / len(text)

    found = {r.page_id: r.score for r in url_filter.judge_urls(pages, rules).where("rule IS NULL").collect()}
    assert found == {i: pytest.approx(likelihood(n, "good/in") - likelihood(n, "good/out"), abs=1e-6)
                     for i, (n, k) in enumerate(urls) if k == "other/in"}
