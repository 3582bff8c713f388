"""Keys that hold a large share of the rows, and near copies at both distances."""

import random

import pytest

from skymesh.llm import line_dedup, simhash, skew, substring_dedup


def test_common_keys_meet_their_row_once(spark):
    held = [(i, "common") for i in range(3000)] + [(i, f"k{i % 700}") for i in range(2100)] + [(1, "alone"), (2, None)]
    rows = spark.createDataFrame(held, "doc_id long, key string").repartition(5)
    table = spark.createDataFrame([("common", 3000, -1)] + [(f"k{i}", 3, i) for i in range(700)] + [("unused", 1, 0)],
                                  "key string, n long, value int")
    found = skew.join_common_keys(rows, table, ["key"], "doc_id").select("doc_id", "key", "value").collect()
    values = {"common": -1} | {f"k{i}": i for i in range(700)}
    assert sorted(map(tuple, found)) == sorted((i, k, values[k]) for i, k in held if k in values)


def test_common_keys_of_empty_tables(spark):
    rows = spark.createDataFrame([], "doc_id long, key string")
    table = spark.createDataFrame([], "key string, n long")
    assert skew.join_common_keys(rows, table, ["key"], "doc_id").collect() == []


def test_a_line_of_all_documents_stays_in_the_first(spark):
    docs = spark.createDataFrame([(i, f"a line that all have\nown line number {i}") for i in range(2000)],
                                 "doc_id long, text string").repartition(7)
    found = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).select("row.doc_id", "text").collect()}
    assert found == {i: ("a line that all have\n" if i == 0 else "") + f"own line number {i}" for i in range(2000)}


def test_a_passage_repeated_within_and_across_documents(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    own = [" ".join(f"own{i}_{j}" for j in range(20)) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([passage] * 40 + [own[i]])) for i in range(60)],
                                 "doc_id long, text string").repartition(7)
    found = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert found == {i: " ".join([passage] * 40 + [own[0]]) if i == 0 else own[i] for i in range(60)}


@pytest.mark.parametrize("radius", [1, 2])
def test_links_reach_no_further_than_the_radius(spark, radius):
    rng = random.Random(3)
    prints = set()
    for _ in range(40):
        start = rng.getrandbits(64)
        prints |= {start} | {start ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(4)}
        prints |= {start ^ (1 << rng.randrange(64))}
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "id long, fp long"), radius).collect()

    def components(pairs):
        root = list(range(len(prints)))

        def find(i):
            while root[i] != i:
                i = root[i]
            return i

        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return [find(i) for i in range(len(prints))]

    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= radius]
    assert components(links) == components(near)
