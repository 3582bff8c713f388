"""URL filtering by host rules, and by character models learnt from the URLs they decide."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Symbols a model can meet, for the chance of one never seen.
SYMBOLS = 256
#: Stands before a text's first character; neither host nor path can hold it.
START = "#"
#: Column of counts for each half of the hosts and each kind of URL.
COUNTS = {(half, allow): f"n{half}_{'allow' if allow else 'block'}" for half in (0, 1) for allow in (True, False)}


class Rule(NamedTuple):
    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query or fragment; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path begins ``path``."""
    found = F.lit(None).cast("struct<text:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.allow).alias("allow"))
                       ).otherwise(found)
    return found


def unruled_parts(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """``host`` without as many last labels, and ``path`` without as many first folders, as any rule names.

    They are cut from every URL alike, so what is left does not show which rule fits.
    """
    labels = max((rule.host.count(".") + 1 for rule in rules), default=1)
    folders = max((len([x for x in rule.path.split("/") if x]) for rule in rules), default=0)
    return (F.regexp_replace(host, rf"(^|\.)[^.]*(\.[^.]*){{0,{labels - 1}}}\z", ""),
            F.regexp_replace(path, rf"\A(/[^/]*){{0,{folders}}}", ""))


def text_windows(text: Column, order: int) -> Column:
    """Each character of ``text`` with the ``order`` characters before it."""
    chars = F.split(F.concat(F.lit(START * order), text), "")
    return F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda at: F.array_join(F.slice(chars, at, order + 1), "")))


def window_odds(windows: DataFrame, order: int) -> DataFrame:
    """``(window, odds0, odds1)``: log odds of each window's last character, by the models of either half.

    ``windows(window, half, allow)`` has a row for each character; where
    ``allow`` is NULL it is only to be judged.  A half has one variable-order
    Markov model of its allowed and one of its blocked URLs, in which shorter
    contexts smooth longer ones (Witten-Bell).  The odds are NULL if the half
    lacks one kind.

    All counts stay in tables: they are summed over every suffix of the windows,
    and joined from the shortest context to the longest.
    """
    names = list(COUNTS.values())
    seen = windows.groupBy("window").agg(*[
        F.count_if((F.col("half") == half) & (F.col("allow") == allow)).alias(name)
        for (half, allow), name in COUNTS.items()])
    suffixes = F.transform(F.sequence(F.lit(1), F.lit(order + 1)), lambda n: F.right("window", n))
    grams = (seen.select(F.explode(suffixes).alias("gram"), *names)
             .groupBy("gram").agg(*[F.sum(name).alias(name) for name in names]))
    # A context has at most one row for each character that follows it.  One that
    # begins before the text says no more than the shorter one inside it.
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    columns = []
    for name in names:
        kinds = F.count_if(F.col(name) > 0).over(context)
        total = F.sum(name).over(context) + kinds
        known = (total > 0) & ~F.col("gram").startswith(START)
        columns += [F.when(known, F.col(name) / total).otherwise(0.0).alias(f"own_{name}"),
                    F.when(known, kinds / total).otherwise(1.0).alias(f"rest_{name}")]
    shares = grams.select("gram", *columns).checkpoint()

    def level(length: int) -> DataFrame:
        return shares.where(F.length("gram") == length)

    chances = level(1).select("gram", *[
        F.when(F.col(f"rest_{name}") < 1, F.col(f"own_{name}") + F.col(f"rest_{name}") / SYMBOLS).alias(name)
        for name in names])
    for length in range(2, order + 2):
        shorter = chances.withColumnRenamed("gram", "suffix")
        chances = (level(length).withColumn("suffix", F.right("gram", F.lit(length - 1))).join(shorter, "suffix")
                   .select("gram", *[(F.col(f"own_{name}") + F.col(f"rest_{name}") * F.col(name)).alias(name)
                                     for name in names]))
    return chances.select(F.col("gram").alias("window"), *[
        F.ln(F.col(COUNTS[half, True]) / F.col(COUNTS[half, False])).alias(f"odds{half}") for half in (0, 1)])


def score_urls(urls: DataFrame, order: int) -> DataFrame:
    """``(row, score)`` for ``urls(row, text, half, allow)``: mean log odds of the characters of ``text``.

    Positive where allowed is likelier, by the models of the half that the URL
    is not in; 0 for an empty text, or if those models lack one kind of URL.
    """
    windows = urls.select("row", "half", "allow", F.explode(text_windows(F.col("text"), order)).alias("window"))
    odds = F.when(F.col("half") == 0, F.col("odds1")).otherwise(F.col("odds0"))
    # Whole billionths add up to the same score in any order.
    sums = (windows.where("allow OR allow IS NULL").join(window_odds(windows, order), "window")
            .groupBy("row").agg((F.sum(F.round(odds * 1e9).cast("long")) / F.count("*") / 1e9).alias("score")))
    return (urls.where("allow OR allow IS NULL").select("row").join(sums, "row", "left")
            .select("row", F.coalesce("score", F.lit(0.0)).alias("score")))


def judge_urls(pages: DataFrame, rules: list[Rule], order: int = 5, allowed_loss: float = 0.01,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages``.

    The longest rule that fits decides.  The URLs that rules decide also train
    one character model for allowed and one for blocked URLs; ``score`` is the
    difference of their log-likelihoods per character, NULL where a rule decides.
    Any other URL is blocked if it scores below 0 and below all but the share
    ``allowed_loss`` of the URLs that a rule allows, so no single odd URL sets the
    threshold.

    Models see neither the end of the host nor the start of the path that rules
    look at (see ``unruled_parts``).  Hosts are dealt into two halves, and each
    half is scored by models of the other one: a URL is not judged by what a
    rule says of other pages on its host, and the allowed URLs that set the
    threshold are scored like the rest.

    A NULL URL, or one without ``://``, has empty parts and scores 0, as does a
    URL whose models lack allowed or blocked URLs to compare.
    """
    host, path = url_parts(F.col(url_col))
    own_host, own_path = unruled_parts(F.col("host"), F.col("path"), rules)
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
        F.concat(own_host, own_path).alias("text"), F.pmod(F.xxhash64(own_host), F.lit(2)).alias("half"))
    parts = parts.select(
        F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", F.col("found.text").alias("rule"),
        F.col("found.allow").alias("allow"), "text", "half").checkpoint()
    scores = score_urls(parts, order).checkpoint()
    scored = parts.join(scores, "row", "left")
    lowest = F.percentile_approx("score", allowed_loss, 10_000)
    threshold = min(0.0, scored.where("allow").agg(lowest).first()[0] or 0.0)
    allowed = F.coalesce("allow", F.col("score") >= threshold)
    return scored.select(
        "page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"),
        F.when(F.isnull("allow"), F.col("score")).alias("score"))
