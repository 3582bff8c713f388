"""Data-quality rules of the fact tables, each a query returning violations.

A load is refused when any check returns a row, so a rejected batch leaves
stored facts untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.sources.catalog import DATA_TYPES


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds for a column; a missing bound is open and NULL passes."""
    column: str
    low: float | None = None
    high: float | None = None

    def broken(self):
        c = F.col(self.column)
        cond = F.lit(False)
        if self.low is not None:
            cond = cond | (c < F.lit(self.low))
        if self.high is not None:
            cond = cond | (c > F.lit(self.high))
        return cond


# Range rules of the stored facts.  Air-quality indices have no upper bound
# (values above 500 are valid).
COORDINATE_RULES = (RangeRule("src_lat", 6, 38), RangeRule("src_lon", 67, 98))
WEATHER_RULES = COORDINATE_RULES + (
    RangeRule("relative_humidity_2m", 0, 100),
    RangeRule("cloud_cover", 0, 100),
    RangeRule("wind_direction_10m", 0, 360),
    RangeRule("precipitation", 0, None),
    RangeRule("wind_speed_10m", 0, None),
)
AIR_QUALITY_RULES = COORDINATE_RULES + (
    RangeRule("pm2_5", 0, None),
    RangeRule("pm10", 0, None),
    RangeRule("us_aqi", 0, None),
    RangeRule("ozone", 0, None),
)
RULES = {"weather": WEATHER_RULES, "air_quality": AIR_QUALITY_RULES}
# Fact columns that must be filled (insertion_id may be empty).
REQUIRED_COLUMNS = ("cell_id", "valid_time", "data_type", "src_lat", "src_lon",
                    "pipeline_run_id", "inserted_at")


def range_violations(df: DataFrame, rules, keep: list[str]) -> DataFrame:
    """Rows breaking at least one rule: the ``keep`` columns and ``rules``, the
    sorted names of the rules broken.  One pass, no shuffle."""
    names = F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.column)) for r in rules]))
    tagged = df.select(*keep, F.array_sort(names).alias("rules"))
    return tagged.where(F.size("rules") > 0)


def null_counts(df: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """One row per column: column_name, null_rows (NaN counts as NULL)."""
    types = dict(df.dtypes)

    def missing(c):
        cond = F.col(c).isNull()
        if types[c] in ("float", "double"):
            cond = cond | F.isnan(c)
        return F.count_if(cond).cast("long").alias(c)

    counts = df.agg(*[missing(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def bad_data_types(df: DataFrame) -> DataFrame:
    """Non-NULL data_type values other than exactly 'historical' or 'forecast', with counts."""
    return (df.where(F.col("data_type").isNotNull() & ~F.col("data_type").isin(*DATA_TYPES))
            .groupBy("data_type").agg(F.count("*").alias("bad_rows")))


def duplicate_keys(df: DataFrame, key=("cell_id", "valid_time", "data_type")) -> DataFrame:
    """Keys (all parts non-NULL) held by more than one row: key and n_rows."""
    filled = df
    for c in key:
        filled = filled.where(F.col(c).isNotNull())
    return (filled.groupBy(*key).agg(F.count("*").alias("n_rows"))
            .where(F.col("n_rows") > 1))


def orphan_cells(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact cell ids missing from the location dimension, with their row counts.

    Rows are counted per cell before the anti join, so a crowded cell is
    pre-aggregated map-side."""
    per_cell = facts.groupBy("cell_id").agg(F.count("*").alias("n_rows"))
    return per_cell.join(dimension.select("cell_id"), "cell_id", "left_anti")


def has_rows(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


def violation_summary(df: DataFrame, rules, dimension: DataFrame | None = None,
                      required=REQUIRED_COLUMNS) -> dict[str, int]:
    """The row count and the counts of rows failing each row-level check, in one
    scan of ``df``: ranges, required columns, data type and (with
    ``dimension``) unknown cells.

    The dimension's cell ids are joined as a broadcast when the caller has
    bounded them; duplicate keys need a shuffle and are checked apart.
    """
    types = dict(df.dtypes)
    rows = df
    if dimension is not None:
        known = dimension.select("cell_id").distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, "cell_id", "left")

    def missing(c):
        cond = F.col(c).isNull()
        if types[c] in ("float", "double"):
            cond = cond | F.isnan(c)
        return cond

    broken = F.lit(False)
    for r in rules:
        broken = broken | F.coalesce(r.broken(), F.lit(False))
    null_any = F.lit(False)
    for c in required:
        null_any = null_any | missing(c)
    aggs = [F.count("*").alias("rows"),
            F.count_if(broken).alias("check_ranges"),
            F.count_if(null_any).alias("check_not_null"),
            F.count_if(F.col("data_type").isNotNull() & ~F.col("data_type").isin(*DATA_TYPES))
            .alias("check_data_type")]
    if dimension is not None:
        aggs.append(F.count_if(F.col("_known").isNull()).alias("check_foreign_key"))
    return {k: int(v) for k, v in rows.agg(*aggs).first().asDict().items()}
