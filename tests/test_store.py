"""Upsert, accumulate and dimension rules on small hand-built fact rows."""

import datetime as dt
from dataclasses import replace
import os

import pytest
from pyspark.sql import types as T

from skymesh.session import new_run_dir
from skymesh.sinks.csv import read_csv, write_csv_replacing
from skymesh.sinks.store import (DuplicateKeyError, accumulate_dataset, read_facts,
                                 upsert_dimension, upsert_facts, upsert_latest, write_facts)
from skymesh.sources.catalog import Variable, fact_schema

UTC = dt.timezone.utc
VARS = [Variable(0, "pm10", "real"), Variable(1, "dust", "real")]
SCHEMA = fact_schema(VARS)


def t(day, hour=0, minute=30):
    return dt.datetime(2024, 6, day, hour, minute, tzinfo=UTC)


def facts(spark, rows, columns=None):
    names = SCHEMA.names if columns is None else columns
    schema = T.StructType([T.StructField(c, SCHEMA[c].dataType, True) for c in names])
    return spark.createDataFrame(rows, schema)


def stored_rows(spark, path):
    return {(r.cell_id, r.valid_time, r.data_type): r for r in read_facts(spark, path, SCHEMA)
            .select(*SCHEMA.names).collect()}


def test_incoming_always_wins_and_absent_columns_stay(spark):
    path = new_run_dir(spark, "t-upsert")
    write_facts(facts(spark, [
        (1, 10.0, 70.0, t(1), 5.0, 7.0, "historical", "p", "a", t(20)),
        (1, 10.0, 70.0, t(1), 6.0, 8.0, "forecast", "p", "a", t(20)),
        (2, 10.0, 70.0, t(2), 1.0, 2.0, "historical", "p", "a", t(20)),
    ]), path)
    cols = ["cell_id", "src_lat", "src_lon", "valid_time", "pm10", "data_type",
            "pipeline_run_id", "insertion_id", "inserted_at"]
    batch = facts(spark, [(1, 10.0, 70.0, t(1), None, "historical", "p", "b", t(10)),
                          (3, 11.0, 71.0, t(3), 4.0, "historical", "p", "b", t(10))], cols)
    assert upsert_facts(spark, batch, path, SCHEMA) == 4
    rows = stored_rows(spark, path)
    h = rows[(1, t(1).replace(tzinfo=None), "historical")]
    assert h.pm10 is None and h.dust == 7.0 and h.insertion_id == "b"  # older inserted_at wins
    assert rows[(1, t(1).replace(tzinfo=None), "forecast")].pm10 == 6.0
    assert rows[(3, t(3).replace(tzinfo=None), "historical")].dust is None
    before = sorted(os.listdir(os.path.join(path, "data_type=forecast", "valid_month=2024-06-01")))
    assert upsert_facts(spark, batch, path, SCHEMA) == 4  # applying again changes nothing
    assert stored_rows(spark, path) == rows
    after = sorted(os.listdir(os.path.join(path, "data_type=forecast", "valid_month=2024-06-01")))
    assert before == after  # an untouched partition is not rewritten


def test_duplicate_batch_keys_are_refused(spark):
    path = new_run_dir(spark, "t-dup")
    row = (1, 10.0, 70.0, t(1), 5.0, 7.0, "historical", "p", "a", t(20))
    with pytest.raises(DuplicateKeyError):
        upsert_facts(spark, facts(spark, [row, row]), path, SCHEMA)


def test_batch_with_missing_key_is_refused(spark):
    path = new_run_dir(spark, "t-nullkey")
    row = (1, 10.0, 70.0, t(1), 5.0, 7.0, None, "p", "a", t(20))
    with pytest.raises(ValueError):
        upsert_facts(spark, facts(spark, [row]), path, SCHEMA)


def test_latest_wins_whatever_the_batching(spark):
    old = (1, 10.0, 70.0, t(1), 1.0, 1.0, "historical", "p", "a", t(5))
    new = (1, 10.0, 70.0, t(1), 2.0, 2.0, "historical", "p", "b", t(9))
    one = new_run_dir(spark, "t-latest")
    upsert_latest(spark, facts(spark, [new]), one, SCHEMA, ["inserted_at"])
    upsert_latest(spark, facts(spark, [old]), one, SCHEMA, ["inserted_at"])
    both = new_run_dir(spark, "t-latest")
    upsert_latest(spark, facts(spark, [old, new]), both, SCHEMA, ["inserted_at"])
    assert stored_rows(spark, one) == stored_rows(spark, both)
    assert list(stored_rows(spark, one).values())[0].pm10 == 2.0


def test_accumulate_keeps_latest_and_sorts(spark):
    path = new_run_dir(spark, "t-acc")
    first = facts(spark, [(2, 10.0, 70.0, t(2), 1.0, 1.0, "historical", "p", "a", t(5)),
                          (1, 10.0, 70.0, t(1), 1.0, 1.0, "historical", "p", "a", None)])
    assert accumulate_dataset(spark, first, path) == 2
    second = facts(spark, [(1, 10.0, 70.0, t(1), 9.0, 1.0, "historical", "p", "b", t(1))])
    assert accumulate_dataset(spark, second, path) == 2
    rows = spark.read.parquet(path).orderBy("cell_id").collect()
    assert rows[0].pm10 == 9.0  # NULL inserted_at is older than any time


def test_dimension_upsert_never_deletes(spark):
    cols = "cell_id int, state string"
    stored = spark.createDataFrame([(1, "old"), (2, "old")], cols)
    new = spark.createDataFrame([(2, "new"), (3, "new")], cols)
    got = {r.cell_id: r.state for r in upsert_dimension(stored, new).collect()}
    assert got == {1: "old", 2: "new", 3: "new"}


def test_csv_round_trip(spark):
    rows = facts(spark, [(1, 10.123457, 70.0, dt.datetime(2024, 6, 1, 0, 30, 0, 123456, UTC),
                          float("nan"), None, "historical", "p", None, t(20))])
    path = new_run_dir(spark, "t-csv")
    write_csv_replacing(rows, path)
    write_csv_replacing(rows, path)
    back = read_csv(spark, path, SCHEMA).collect()
    assert len(back) == 1
    r = back[0]
    assert r.src_lat == rows.first().src_lat and r.dust is None and r.insertion_id is None
    assert r.valid_time == dt.datetime(2024, 6, 1, 0, 30, 0, 123456)
    assert r.pm10 != r.pm10  # NaN stays NaN
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().startswith("cell_id,src_lat")


def test_extract_csv_reads_back_with_declared_schema(spark, odd_root):
    from skymesh.plans.ingest_jobs import dataset_csv_scan, source_variables
    from skymesh.sources.extracts import read_extracts
    rows = dataset_csv_scan(spark, odd_root)
    path = new_run_dir(spark, "t-extract-csv")
    write_csv_replacing(rows.withColumnRenamed("valid_time", "time"), path)
    back = read_extracts(spark, path, source_variables(spark, odd_root, "air_quality"), "csv")
    assert back.columns == rows.columns
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_dimension_store_refuses_another_grid(spark, odd_root):
    from skymesh.operators.grid import DEFAULT_GRID
    from skymesh.plans import run_jobs
    from skymesh.sinks.store import GridMismatchError
    store = run_jobs.Store(new_run_dir(spark, "t-dim"))
    first = run_jobs.build_grid_master(spark, odd_root, store).count()
    assert run_jobs.build_grid_master(spark, odd_root, store).count() == first
    taller, shorter = replace(DEFAULT_GRID, lat_max=40.0), replace(DEFAULT_GRID, lat_max=30.0)
    for other in (DEFAULT_GRID.with_res(1.0), taller, shorter):  # the last two keep the ids of common cells
        with pytest.raises(GridMismatchError):
            run_jobs.build_grid_master(spark, odd_root, store, other)
    assert spark.read.parquet(store.dimension).count() == first


def test_run_log_failure_does_not_raise(spark):
    from skymesh.sinks.runlog import RunEntry, append_run_log
    blocker = new_run_dir(spark, "t-log")
    with open(blocker, "w") as fh:  # a plain file where the log folder should be
        fh.write("not a table")
    now = dt.datetime(2024, 6, 20, tzinfo=UTC)
    entry = RunEntry("weather", "forecast", dt.date(2024, 6, 20), None, 0, "skipped", "x" * 400,
                     now, now)
    assert append_run_log(spark, [entry], blocker, "run-0001", "run") is None
    good = new_run_dir(spark, "t-log")
    rows = append_run_log(spark, [entry, entry], good, "run-0001", "run").collect()
    assert [r.run_id for r in rows] == [1, 2] and len(rows[0].error) == 300
