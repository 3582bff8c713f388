"""Runs repeated with other settings, outputs replaced midway, and names kept by CSV."""

import datetime as dt
import glob

import pytest

from skymesh.plans.geo_jobs import attach_labels
from skymesh.plans.run_jobs import run_backfill
from skymesh.sinks import replace
from skymesh.sinks.csv import read_csv, write_csv_replacing
from skymesh.sinks.replace import finish_replacing, replace_output, replace_partitions


def test_backfill_windows_keep_apart(spark, small_root, tmp_path):
    out = str(tmp_path / "backfill")

    def stored():
        files = glob.glob(f"{out}/weather-*/**/*.parquet", recursive=True)
        return spark.read.parquet(*files).count() if files else 0

    def run(first, last):
        done = run_backfill(spark, small_root, out, dt.date(2024, first, 1), dt.date(2024, last, 28))
        return done.selectExpr("coalesce(sum(rows), 0)").first()[0]

    early = run(1, 6)
    late = run(7, 12)
    assert early + late > 0 and stored() == early + late
    assert run(1, 6) == 0 and stored() == early + late


def test_outer_spaces_survive_csv(spark, tmp_path):
    rows = spark.createDataFrame([(" Delhi ",), ("Agra\t",)], "name string")
    write_csv_replacing(rows, str(tmp_path / "out"))
    assert sorted(r.name for r in read_csv(spark, str(tmp_path / "out"), rows.schema).collect()) == [" Delhi ", "Agra\t"]


def test_a_failed_write_leaves_the_old_output(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_output(spark, path, lambda fresh: spark.range(3).write.parquet(fresh))

    def stop(fresh):
        spark.range(9).write.parquet(fresh)
        raise RuntimeError("stopped halfway")

    with pytest.raises(RuntimeError):
        replace_output(spark, path, stop)
    assert spark.read.parquet(path).count() == 3
    replace_output(spark, path, lambda fresh: spark.range(5).write.parquet(fresh))
    assert spark.read.parquet(path).count() == 5


def test_a_stopped_partition_swap_is_finished_by_the_next_upsert(spark, tmp_path, monkeypatch):
    path, staged = str(tmp_path / "table"), str(tmp_path / "staged")
    rows = spark.range(6).selectExpr("id % 3 as a", "id % 2 as b", "id as value")
    rows.write.partitionBy("a", "b").parquet(path)
    rows.where("a < 2").selectExpr("a", "b", "value + 100 as value").write.partitionBy("a", "b").parquet(staged)
    monkeypatch.setattr(replace, "finish_replacing", lambda *_: None)  # stopped before the first move
    replace_partitions(spark, path, staged, 2)
    monkeypatch.undo()
    assert spark.read.parquet(path).agg({"value": "sum"}).first()[0] == 15
    # Half of the moves were made before the stop.
    (tmp_path / "table" / "_half").mkdir()
    (tmp_path / "table" / "a=0" / "b=0").rename(tmp_path / "table" / "_half" / "old")
    (tmp_path / "staged" / "a=0" / "b=0").rename(tmp_path / "table" / "a=0" / "b=0")
    for _ in range(2):
        finish_replacing(spark, path)
        found = {r.value for r in spark.read.parquet(path).collect()}
        assert found == {v + 100 * (v % 3 < 2) for v in range(6)}


def test_crowded_coordinates_are_shared_between_tasks(spark):
    rows = spark.range(2000).selectExpr(
        "cast(if(id < 1900, 1, if(id < 1950, 2, null)) as float) src_lat", "cast(1 as float) src_lon", "id", "'x' as data_type")
    labels = spark.createDataFrame([(1.0, 1.0, "S", "D", "1")],
                                   "src_lat float, src_lon float, state string, district string, pincode string")
    few, many = [attach_labels(rows, labels, small, ("data_type",)) for small in (True, False)]
    assert few.columns == many.columns == ["src_lat", "src_lon", "id", "state", "district", "pincode", "data_type"]
    assert many.exceptAll(few).count() == 0 and many.count() == 2000 and many.where("state = 'S'").count() == 1900
