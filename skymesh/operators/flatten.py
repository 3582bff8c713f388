"""Landed hourly responses to one typed row per cell and step.

A response holds, for one cell, a time axis ``[start_s, end_s)`` with step
``step_s`` and one array per variable.  It yields ``n = (end_s - start_s) div
step_s`` rows; step ``k`` is at ``start_s + k * step_s`` and variable ``i``
takes ``series[i][k]``.  A response whose arrays do not all hold ``n`` values
yields nothing and is reported by :func:`mismatched_responses`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skymesh.sources.catalog import Variable


def _steps() -> Column:
    return F.when(F.col("step_s") > 0,
                  F.expr("(end_s - start_s) div step_s")).otherwise(F.lit(None).cast("long"))


def _arrays_fit(n_vars: int) -> Column:
    return ((F.size("series") == F.lit(n_vars))
            & F.forall("series", lambda a: F.size(a) == F.col("_n")))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(c, F.lit(None).cast("float"))


def measurement(series_value: Column, var: Variable) -> Column:
    """A landed float as its stored type: NaN is NULL, code columns are rounded to
    smallint (a value outside the smallint range becomes NULL rather than
    failing the job)."""
    value = nan_to_null(series_value.cast("float"))
    if var.stored_type == "smallint":
        return F.round(value).try_cast("smallint").alias(var.name)
    return value.alias(var.name)


def flatten_responses(responses: DataFrame, vars_: list[Variable],
                      keep: tuple[str, ...] = ("data_type", "landed_at")) -> DataFrame:
    """Explode responses to rows: cell_id, src_lat, src_lon, valid_time, the
    variables, then the ``keep`` columns copied from the response."""
    n_vars = len(vars_)
    sized = responses.withColumn("_n", _steps())
    valid = sized.where((F.col("_n") > 0) & _arrays_fit(n_vars))
    steps = valid.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_k"))
    values = [measurement(F.get(F.get("series", F.lit(v.position)), F.col("_k").cast("int")), v)
              for v in vars_]
    return steps.select(
        F.col("cell_id").cast("int").alias("cell_id"),
        F.col("src_lat").cast("float").alias("src_lat"),
        F.col("src_lon").cast("float").alias("src_lon"),
        F.timestamp_seconds(F.col("start_s") + F.col("_k") * F.col("step_s")).alias("valid_time"),
        *values,
        *[F.col(c) for c in keep])


def mismatched_responses(responses: DataFrame, n_vars: int) -> DataFrame:
    """Responses whose arrays do not match their time axis or the variable list:
    cell_id, start_s, end_s, step_s, data_type, landed_at, expected_steps, array_sizes."""
    sized = responses.withColumn("_n", _steps())
    bad = sized.where(F.col("_n").isNull() | (F.col("_n") < 0) | ~_arrays_fit(n_vars))
    return bad.select("cell_id", "start_s", "end_s", "step_s", "data_type", "landed_at",
                      F.col("_n").alias("expected_steps"),
                      F.transform("series", lambda a: F.size(a)).alias("array_sizes"))


def count_mismatched(responses: DataFrame, n_vars: int, counter: Observation | None = None) -> DataFrame:
    """``responses`` unchanged; reading them counts those that do not match their time axis.

    The count, ``mismatched``, is among the observed metrics of the query that reads
    them, and in ``counter.get`` after it.  No extra pass is made over the arrays."""
    sized = responses.withColumn("_n", _steps())
    bad = F.col("_n").isNull() | (F.col("_n") < 0) | ~_arrays_fit(n_vars)
    return sized.observe(counter or Observation(), F.count_if(bad).alias("mismatched")).drop("_n")


def overlaps_window(start_epoch: int, end_epoch: int) -> Column:
    """Responses whose time axis meets ``[start_epoch, end_epoch)``; applied
    before exploding, so out-of-window responses are never expanded."""
    return (F.col("start_s") < F.lit(end_epoch)) & (F.col("end_s") > F.lit(start_epoch))
