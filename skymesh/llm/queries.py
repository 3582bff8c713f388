"""Corpus queries over a folder with the tables documents, pages, benchmark and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.sources.tables import read_table

from .byte_bpe import decode_ids, encode_texts
from .decontamination import contaminated_documents
from .line_dedup import drop_shared_lines
from .packing import pack_documents
from .quality_model import score_quality
from .quality_rules import judge_documents
from .resampling import draw_like_target
from .simhash import near_duplicates
from .substring_dedup import drop_repeated_passages
from .token_counts import count_tokens
from .url_filter import Rule, judge_urls

URL_RULES = [Rule("net", "/", False), Rule("example.net", "/en/", True),
             Rule("example.com", "/de/", False), Rule("org", "/fr/", True)]
LONGEST_CONTEXT = 2048


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and the least id of its group of near copies."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=2)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to fetch each page, by the longest fitting rule or the character models."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ids."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labelled = read_table(spark, root, "labels").where(~held_out).select(
        "doc_id", F.col("quality").alias("label"))
    return score_quality(read_table(spark, root, "documents"), labelled).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_items(items: DataFrame) -> DataFrame:
    """``(item_id, question, answer)``: an item's last sentence is its answer, what precedes it the question."""
    pattern = r"(?s)^(.*[.?!\n])\s*([^.?!\n]*\w[^.?!\n]*[.?!\s]*)$"
    text = F.coalesce("text", F.lit(""))
    split = text.rlike(pattern)
    return items.select(
        "item_id", F.when(split, F.regexp_extract(text, pattern, 1)).otherwise(text).alias("question"),
        F.when(split, F.regexp_extract(text, pattern, 2)).otherwise("").alias("answer"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that training documents contain."""
    return contaminated_documents(read_table(spark, root, "documents"),
                                  benchmark_items(read_table(spark, root, "benchmark")))


def unshared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after lines that an earlier document has are dropped."""
    return drop_shared_lines(read_table(spark, root, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    return count_tokens(read_table(spark, root, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > LONGEST_CONTEXT)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The piece of a document in each training sequence of at most 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = judge_documents(read_table(spark, root, "documents"))
    return judged.select("doc_id", "m.*", "base_failed", "kept")


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after passages that an earlier document has are cut."""
    return drop_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document for the benchmark's kind of text, and the rank of the sample drawn by it."""
    return draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
