"""Training documents that contain benchmark items, by BM25 retrieval and overlap."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
SHINGLE = 5


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[str]:
    """Runs of five words, or the whole of a shorter text."""
    if not words:
        return set()
    return {" ".join(words[i:i + SHINGLE]) for i in range(max(len(words) - SHINGLE, 0) + 1)}


class ItemIndex:
    """Inverted index of benchmark items with block maxima.

    A posting holds a term's BM25 weight in an item as a share of the item's
    greatest possible score, so a passage with all words of an item scores 1.
    Items lie in at most ``max_blocks`` blocks; ``bounds[term, block]`` is the
    term's greatest share there.
    """

    def __init__(self, items: list[tuple], in_items: dict[str, int], n_items: int, mean: float,
                 max_blocks: int = 32):
        """Index ``items(key, question, answer)``, which may be a part of the benchmark.

        ``in_items`` says in how many of all its ``n_items`` items a word is, ``mean`` how long these are."""
        self.items = [(key, shingles(words_of(q)), words_of(a)) for key, q, a in items]
        texts = [words_of(q) + words_of(a) for _, q, a in items]
        self.reach = max(map(len, texts))
        counts = [Counter(t) for t in texts]
        self.terms = {w: i for i, w in enumerate(dict.fromkeys(w for c in counts for w in c))}
        self.block = -(-len(items) // max_blocks) if len(items) > 8 * max_blocks else 8
        self.bounds = np.zeros((len(self.terms), -(-len(items) // self.block)), np.float32)
        self.postings: list[dict[int, list]] = [{} for _ in range(self.bounds.shape[1])]
        for item, (count, text) in enumerate(zip(counts, texts)):
            weights = {}
            for w, n in count.items():
                rarity = math.log(1 + (n_items - in_items[w] + 0.5) / (in_items[w] + 0.5))
                weights[w] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
            total = sum(weights.values())
            for w, weight in weights.items():
                spot = self.terms[w], item // self.block
                self.postings[spot[1]].setdefault(spot[0], []).append((item, weight / total))
                self.bounds[spot] = max(self.bounds[spot], weight / total)

    def retrieve(self, terms: np.ndarray, blocks: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items of ``blocks`` whose score for the distinct query ``terms`` reaches ``threshold``.

        Block-max WAND's test decides what is scored: a block is skipped whole
        unless the greatest shares of the query's terms in it add up to the threshold.
        """
        found = []
        sums = self.bounds[np.ix_(terms, blocks)].sum(axis=0)
        for block in blocks[sums >= threshold - 1e-4].tolist():
            postings, scores = self.postings[block], defaultdict(float)
            for term in terms[self.bounds[terms, block] > 0].tolist():
                for item, share in postings[term]:
                    scores[item] += share
            found += [(item, score) for item, score in scores.items() if score >= threshold]
        return found

    def matches(self, text: str | None, threshold: float, overlap: float) -> dict[int, tuple]:
        """Items that ``text`` contains: ``{item: (score, question overlap, answer overlap)}``.

        The text is cut into chunks as long as the longest item; two neighbouring
        chunks are a passage, so each place for an item lies inside one.
        """
        words = words_of(text)
        known = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(known >= 0)
        if not len(at):
            return {}
        size = len(self.terms)
        spots = np.unique(at // self.reach * size + known[at])
        chunks, starts = np.unique(spots // size, return_index=True)
        terms = spots % size
        sums = np.zeros((int(chunks[-1]) + 2, self.bounds.shape[1]), np.float32)
        sums[chunks] = np.add.reduceat(self.bounds[terms], starts, axis=0)
        hopeful = sums[:-1] + sums[1:] >= threshold - 1e-4
        inside = dict(zip(chunks.tolist(), np.split(terms, starts[1:])))
        none = np.zeros(0, np.int64)
        best: dict[int, tuple] = {}
        for chunk in np.flatnonzero(hopeful.any(axis=1)).tolist():
            query = np.union1d(inside.get(chunk, none), inside.get(chunk + 1, none))
            for item, score in self.retrieve(query, np.flatnonzero(hopeful[chunk]), threshold):
                passage = words[chunk * self.reach:(chunk + 2) * self.reach]
                _, question, answer = self.items[item]
                runs = shingles(passage)
                if len(question) == 1:
                    runs |= {q for q in question if f" {q} " in f" {' '.join(passage)} "}
                in_question = len(question & runs) / len(question) if question else 1.0
                in_answer = len(set(answer) & set(passage)) / len(set(answer)) if answer else 1.0
                if min(in_question, in_answer) >= overlap:
                    best[item] = max(best.get(item, (0.0,)), (score, in_question, in_answer))
        return best


def contaminated_documents(docs: DataFrame, items: DataFrame, threshold: float = 0.7,
                           overlap: float = 0.8, shard_items: int = 20_000, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for contained items.

    ``items(item_id, question, answer)`` is the benchmark.  Every passage of every
    document is a BM25 query against the items; those that reach ``threshold``
    of an item's greatest score are checked: at least ``overlap`` of the
    question's five-word runs and of the answer's words must be in the passage.
    A missing question or answer is not checked; items without any word, and
    NULL or empty texts, match nothing.  Repeated rows give repeated results.

    The index travels with the job, in shards of at most about ``shard_items`` items, with one
    pass over the documents for each.  Words are weighed by the whole benchmark, so shards change
    no result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    rows = items.select(F.col("item_id").cast("long"), "question", "answer")
    shards = max(1, -(-rows.count() // shard_items))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)))
    words = rows.mapInArrow(_item_words, "shard long, word string, n long").checkpoint()
    n_items, mean = words.where("word IS NULL").agg(F.count("*"), F.avg("n")).first()
    in_items = words.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n"))
    result = spark.createDataFrame([], schema)
    for shard in range(shards if n_items else 0):
        own = [tuple(r)[:3] for r in rows.where(F.col("shard") == shard).collect()
               if words_of(r.question) or words_of(r.answer)]
        if own:
            own.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
            known = in_items.join(words.where(F.col("shard") == shard).select("word"), "word", "left_semi").collect()
            index = ItemIndex(own, {r.word: r.n for r in known}, n_items, mean)
            result = result.union(texts.mapInArrow(_search(index, threshold, overlap), schema))
    return result


def _item_words(batches):
    """Each word of an item once, and a row without a word for the item's length."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            words = words_of(row["question"]) + words_of(row["answer"])
            if words:
                found += [(row["shard"], None, len(words)), *((row["shard"], w, 1) for w in dict.fromkeys(words))]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                          pa.array(columns[2], pa.int64())], ["shard", "word", "n"])


def _search(index: ItemIndex, threshold: float, overlap: float):
    def work(batches):
        for batch in slices(batches):
            found = defaultdict(list)
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for item, scores in index.matches(text, threshold, overlap).items():
                    for column, value in enumerate((key, index.items[item][0], *scores)):
                        found[column].append(value)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(found[i], kind) for i, kind in enumerate(kinds)],
                                             ["doc_id", "item_id", "score", "question_overlap",
                                              "answer_overlap"])

    return work
