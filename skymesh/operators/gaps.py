"""Unbroken runs of missing steps in a series with a fixed step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def missing_runs(present: DataFrame, groups: DataFrame, by: list[str], start_s: int, end_s: int,
                 step_s: int = 3600, time: str = "valid_time") -> DataFrame:
    """The steps of ``[start_s, end_s)`` that ``present`` lacks, as its longest unbroken runs.

    ``groups`` lists every group (columns ``by``) that should have all steps.  One
    row per run: ``by``, ``gap_start`` and ``gap_end`` (first and last missing
    step) and ``steps``.  Times between two steps fill nothing, repeated times
    count once.

    Expected steps are never listed.  Each group gets a mark before its first and
    after its last step, and a run is a jump between neighbouring marks, so a group
    without rows costs two marks.  Repeats are dropped before the window, which
    leaves a group at most one row for each step.
    """
    micros = F.unix_micros(time) - F.lit(start_s * 1_000_000)
    steps = (end_s - start_s) // step_s
    found = (present.where((F.pmod(micros, F.lit(step_s * 1_000_000)) == 0)
                           & (micros >= 0) & (micros < F.lit(steps * step_s * 1_000_000)))
             .select(*by, F.expr(f"(unix_seconds({time}) - {start_s}) div {step_s}").alias("step"))
             .distinct())
    ends = groups.select(*by, F.explode(F.array(F.lit(-1), F.lit(steps)).cast("array<long>")).alias("step"))
    marks = found.unionByName(ends).withColumn(
        "before", F.lag("step").over(Window.partitionBy(*by).orderBy("step")))

    def at(step):
        return F.timestamp_seconds(F.lit(start_s) + step * F.lit(step_s))

    return marks.where("step - before > 1").select(
        *by, at(F.col("before") + 1).alias("gap_start"), at(F.col("step") - 1).alias("gap_end"),
        (F.col("step") - F.col("before") - 1).alias("steps"))
