"""URL verdicts, quality scores, benchmark leaks and archive audits on rows made up for the tests."""

import random

import pytest

from skymesh.llm.decontamination import contaminated_documents
from skymesh.llm.fixity import audit_replicas
from skymesh.llm.quality_model import score_quality
from skymesh.llm.quality_rules import judge_documents, without_repeated_lines
from skymesh.llm.queries import URL_RULES
from skymesh.llm.url_filter import judge_urls


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.NET/en/1?q", "http://example.net/fr/1", "http://notnet/", None, "no scheme",
            "http://x.org/fr/", "http://net"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).collect()
    found = {r.page_id: (r.host, r.path, r.rule) for r in rows}
    assert found == {0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("example.net", "/fr/1", "net/"),
                     2: ("notnet", "/", None), 3: ("", "", None), 4: ("", "", None),
                     5: ("x.org", "/fr/", "org/fr/"), 6: ("net", "", None)}
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_a_blocked_section_does_not_block_its_domain(spark):
    names = [f"{a}{b}" for a in ("river", "stone", "cloud", "field") for b in ("side", "view", "gate", "land", "mark")]
    urls = [f"http://{name}.example.{section}/{i}.html" for name in names for i in range(3)
            for section in ("net/en", "net/fr", "com/de", "com/en", "org/fr", "org/en")]
    # Host names made up for the test; only blocked pages are on hosts like the last ones.
    urls += [f"http://zzq{i}-xxjq.example.{section}/1.html" for i in range(20) for section in ("com/de", "com/en")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).collect()
    judged = [r for r in rows if r.rule is None]
    assert len(judged) == 140
    assert {r.host for r in judged if r.verdict == "block"} == {f"zzq{i}-xxjq.example.com" for i in range(20)}


def test_one_odd_allowed_url_does_not_move_the_threshold(spark):
    # Host names made up for the test: one allowed page is on a host like those of blocked pages.
    urls = [f"http://{a}{b}{c}.example.{section}/1.html" for a in ("river", "stone", "cloud", "field")
            for b in ("side", "view", "gate", "land", "mark") for c in ("", "er", "ing", "s", "ed")
            for section in ("net/en", "com/en")]
    urls += [f"http://zzq{i}-xxjq.example.{section}/1.html" for i in range(20) for section in ("com/de", "com/en")]
    urls += ["http://zzq77-xxjq-zzq-xxjq.example.net/en/1.html"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {r.host for r in judge_urls(pages, URL_RULES, allowed_loss=0.02).collect() if not r.rule and r.verdict == "block"}
    assert blocked == {f"zzq{i}-xxjq.example.com" for i in range(20)}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
    assert judge_urls(pages.union(pages), URL_RULES).count() == 2 * len(urls)


@pytest.mark.parametrize("others", [0, 3000])
def test_lines_that_a_host_repeats_reject_a_document(spark, others):
    notice = "Please sign in or register to read the rest of this story on our site today"
    own = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(others + 11)]
    rows = [(i, f"{text}\n{notice}" if i < 11 else text, "a") for i, text in enumerate(own)]
    rows += [(5000, notice.upper(), "a"), (5001, notice, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [(r.doc_id, r.base_failed) for r in judge_documents(docs).where("NOT kept").collect()] == [(5000, False)]
    texts = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert texts == {r[0]: "" if r[0] == 5000 else own[r[0]] if 0 < r[0] < 11 else r[1] for r in rows}


def test_quality_follows_similar_documents(spark):
    rows = [(i, f"Plain words make up sentence {i}." if i % 2 else f"$$$ ### {i} &&& !!! %%%") for i in range(60)]
    docs = spark.createDataFrame(rows + [(98, None), (99, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(40, 60))
    assert len(scores) == 62 and all(0 <= s <= 1 for s in scores.values())


def test_quality_tells_words_of_the_same_shape_apart(spark):
    draw, good, bad = random.Random(5), ["river", "stone", "cloud", "field"], ["bonus", "prize", "lucky", "cheap"]
    rows = [(i, " ".join(draw.choices(good if i % 2 else bad, k=30))) for i in range(200)]
    docs = spark.createDataFrame(rows + rows[150:] + [(300, "river stone " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, label int")
    found = score_quality(docs, labels).collect()
    assert len(found) == 251
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in found if 150 <= r.doc_id < 200)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_contained_items_are_found(spark):
    question, answer = "Which seven rivers cross the old stone valley before winter begins?", "Only the grey one."
    filler = " ".join(f"filler{i}" for i in range(300))
    docs = spark.createDataFrame(
        [(1, f"{filler} {question.upper()} {answer} {filler}"), (2, filler), (3, None), (4, question)],
        "doc_id long, text string")
    items = spark.createDataFrame([(7, question, answer), (8, None, None), (9, "Another item about boats", "Sail away now")],
                                  "item_id long, question string, answer string")
    assert [(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()] == [(1, 7)]


def test_shards_change_no_leak(spark):
    # Made-up questions that share some words, so that rarity matters.
    draw, common = random.Random(2), [f"common{i}" for i in range(40)]
    items = [(i, " ".join(draw.choices(common, k=8) + [f"own{i}x{j}" for j in range(4)]), f"answer{i} {draw.choice(common)}")
             for i in range(60)]
    texts = [" ".join([*draw.choices(common, k=50), q, a if i % 3 else "no", *draw.choices(common, k=50)]) for i, q, a in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    whole, cut = [{(r.doc_id, r.item_id): r.score for r in contaminated_documents(docs, table, shard_items=n).collect()}
                  for n in (100, 7)]
    assert len(whole) >= 40 and cut.keys() == whole.keys()
    assert cut == pytest.approx(whole)
    assert contaminated_documents(docs, table.limit(0)).count() == contaminated_documents(docs.limit(0), table).count() == 0


def test_audit_names_each_damaged_record(spark):
    rows = [(f"a{i % 2}", i * 50_000, bytes([i % 250]) * 9) for i in range(60)]
    copy = [r for r in rows if r[1] != 100_000] + [("a0", 7, b"new"), rows[5]]
    copy[9] = (*copy[9][:2], b"damaged")
    schema = "archive string, offset long, content binary"
    left, right = spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)
    found = {(r.archive, r.offset, r.problem) for r in audit_replicas(left, right).collect()}
    assert found == {("a0", 100_000, "missing"), ("a0", 7, "extra"), (*copy[9][:2], "changed")}
    assert audit_replicas(left, left).count() == 0
