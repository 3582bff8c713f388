"""Document quality rules: text measures and lines that a host repeats everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _long(column: Column) -> Column:
    return column.cast("long")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``m``: the word, symbol and repetition counts of each whole text.

    ``m`` has ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier one) and ``n_repeat_words`` (words inside five-word windows that
    occur at least twice).  A NULL text has no words.
    """
    others = [c for c in docs.columns if c != "m"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    step = docs.select(
        *others,
        F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("_split"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("_lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).alias("_symbols"))
    step = step.select(
        *others, "_symbols",
        F.transform("_split", lambda w: F.xxhash64(w)).alias("_words"),
        F.length(F.array_join("_split", "")).alias("_word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dup_lines"))
    runs = F.transform("_words", lambda w, i: F.xxhash64(
        w, *[F.get("_words", i + k) for k in range(1, WINDOW)]))
    step = step.withColumn("_windows", F.when(
        F.size("_words") >= WINDOW, F.slice(runs, 1, F.size("_words") - WINDOW + 1)))
    # Sorting brings equal windows together; texts without any skip it.
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    step = step.withColumn("_found", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"])
                 | (x["h"] == F.get("_sorted", i + 1)["h"])), lambda x: x["i"])))
    # Each repeated window covers the words up to the next one, five at most.
    covered = F.aggregate(
        F.transform("_found", lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_found", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return step.select(*others, F.struct(
        _long(F.size("_words")).alias("n_words"), _long(F.col("_word_chars")).alias("word_chars"),
        _long(F.col("_symbols")).alias("n_symbols"), _long(F.col("_dup_lines")).alias("n_dup_lines"),
        _long(F.coalesce(covered, F.lit(0))).alias("n_repeat_words")).alias("m"))


def host_repeated_lines(docs: DataFrame, max_documents: int = 10, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """``(doc_id, total, at, n)``: the lines above the limit, by position, with their and the document's length.

    A line is above the limit if more than ``max_documents`` documents of its
    host hold it, however many documents the host has.  Such lines go from every
    document but the first of the host (least id) that has them.  Lines compare
    trimmed and in lower case.
    """
    lines = F.filter(F.transform(
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"),
        lambda x, i: F.struct(F.lower(F.btrim(x, F.lit(BLANKS))).alias("x"), i.alias("at"))), lambda x: x.x != "")
    held = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col), F.lit("")).alias("host"),
        F.transform(lines, lambda x: F.struct(F.xxhash64(x.x).alias("k"), F.length(x.x).alias("n"), x.at.alias("at"))
                    ).alias("lines"))
    above = (held.select("doc_id", "host", F.explode(F.array_distinct("lines.k")).alias("k"))
             .groupBy("host", "k").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first"))
             .where(F.col("n_docs") > max_documents).select("host", "k", "first"))
    total = F.aggregate("lines.n", F.lit(0), lambda a, n: a + n)
    spots = held.select("doc_id", "host", total.alias("total"), F.explode("lines").alias("line"))
    return (spots.select("doc_id", "host", "total", "line.*")
            .join(above, ["host", "k"]).where("doc_id > first").select("doc_id", "total", "at", "n").distinct())


def depleted_documents(docs: DataFrame, max_lost: float = 0.5, **limits) -> DataFrame:
    """``(doc_id, lost)`` for documents that lose more than ``max_lost`` of their characters with the
    lines above the limit (see ``host_repeated_lines``, which takes ``limits``).

    Rows without an id count for others but are never depleted; a NULL host is
    a host of its own.  Rows that repeat an id count as further documents for
    the limit and lose their lines once.
    """
    return (host_repeated_lines(docs, **limits)
            .groupBy("doc_id").agg((F.sum("n") / F.max("total")).alias("lost"))
            .where(F.col("lost") > max_lost))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with all columns, their texts without the lines above the limit."""
    gone = host_repeated_lines(docs, id_col=id_col, text_col=text_col, **limits).groupBy(
        F.col("doc_id").alias(id_col)).agg(F.collect_set("at").alias("gone"))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    return docs.join(gone, id_col, "left").withColumn(
        text_col, F.when(F.isnull("gone"), F.col(text_col)).otherwise(kept)).select(docs.columns)


def base_failure(min_words: int, max_repeated: int) -> Column:
    """Whether the measures ``m`` show too few words, or too large a percentage in repeated windows."""
    return ((F.col("m.n_words") < min_words)
            | (100 * F.col("m.n_repeat_words") > max_repeated * F.col("m.n_words")))


def judge_documents(docs: DataFrame, min_words: int = 10, max_repeated: int = 20,
                    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    **limits) -> DataFrame:
    """``(doc_id, m, base_failed, kept)``: measures and verdict of every document.

    The base rules reject fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of the words in repeated five-word windows.  The
    rest is kept unless the lines that its host repeats deplete it (see
    ``depleted_documents``, which takes ``limits``).
    """
    measured = text_measures(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    depleted = depleted_documents(docs, id_col=id_col, text_col=text_col, host_col=host_col, **limits)
    return (measured.select("doc_id", "m", base_failure(min_words, max_repeated).alias("base_failed"))
            .join(depleted, "doc_id", "left")
            .select("doc_id", "m", "base_failed", (~F.col("base_failed") & F.isnull("lost")).alias("kept")))


def keep_good_documents(docs: DataFrame, min_words: int = 10, max_repeated: int = 20,
                        id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` would keep, with all their columns."""
    depleted = depleted_documents(docs, id_col=id_col, text_col=text_col, host_col=host_col, **limits)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # A filter would be pushed below the steps of text_measures and repeat them inside
    # one another; exploding one value for each passing row is not.
    passed = F.explode(F.when(~base_failure(min_words, max_repeated), F.array(F.lit(True))))
    return (text_measures(rows).select("row", "doc_id", passed.alias("passed"))
            .join(depleted, "doc_id", "left_anti").select("row.*"))
