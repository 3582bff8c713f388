"""Error measures of forecasts, for many variables in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_measures(pairs: DataFrame, names: list[str], by: list[str]) -> DataFrame:
    """``variable``, ``by``, ``n_pairs``, ``bias``, ``mae`` and ``rmse`` of paired values.

    ``pairs`` has the columns ``f_<name>`` (forecast) and ``o_<name>`` (observed).  A
    pair with a NULL does not count, a variable without pairs has no row.  All
    variables are summed side by side in one aggregate, so a task sends one row per
    group to the shuffle; only its result is turned into rows.
    """
    def miss(name):
        return F.col(f"f_{name}").cast("double") - F.col(f"o_{name}").cast("double")

    sums = pairs.select(*by, *[miss(c).alias(c) for c in names]).groupBy(*by).agg(*[
        F.struct(F.count(c).alias("n_pairs"), F.avg(c).alias("bias"), F.avg(F.abs(c)).alias("mae"),
                 F.sqrt(F.avg(F.col(c) * F.col(c))).alias("rmse")).alias(c) for c in names])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("e")) for c in names]))
    return (sums.select(*by, rows.alias("r")).where("r.e.n_pairs > 0")
            .select("r.variable", *by, "r.e.*"))
