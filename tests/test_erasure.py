"""Erasing buyers from stored tables. All purchases and buyers are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gmvlake.functions.hashing import row_hash
from gmvlake.operators.history import backfill
from gmvlake.plans import erasure
from gmvlake.plans.erasure import erase_buyers, most_active_buyers
from gmvlake.plans.storage import LakePaths, read_history, write_history
from gmvlake.sources.landing import land_log
from gmvlake.sources.schemas import HISTORY_COLUMNS
from tests.helpers import empty_history, extras, items, purchases

TABLE = "purchase_events"


@pytest.fixture
def stored(spark, tmp_path):
    """Three purchases over three days: one changes its buyer, one belongs to an id that only looks alike."""
    log = purchases(spark, [
        ("2024-01-01 10:00:00", "1", "70", "5", "INICIADA"), ("2024-01-02 10:00:00", "1", "71", "5", "APROVADA"),
        ("2024-01-02 11:00:00", "2", "070", "5", "INICIADA"), ("2024-01-03 09:00:00", "3", None, "5", "INICIADA"),
        ("2024-01-03 09:00:00", "4", "70", "5", "INICIADA", {"transaction_date": "unknown"})])
    priced = items(spark, [("2024-01-01 10:00:00", "1", "9", 2, 10.0), ("2024-01-02 11:00:00", "2", "9", 1, 7.0)])
    paths = LakePaths.under(str(tmp_path / "landing"), str(tmp_path / "lake"))
    land_log(log, paths.landing, TABLE)
    write_history(backfill(empty_history(spark), log, priced, extras(spark, [])), paths)
    return paths, log


def rows(spark, paths):
    found = read_history(spark, paths).select(HISTORY_COLUMNS).withColumn("fresh", row_hash())
    return {(r.purchase_id, r.valid_from): r.asDict() for r in found.collect()}


def files(root):
    return {p for p in Path(root).rglob("*.parquet")}


def test_only_listed_buyers_go_and_only_their_files_change(spark, stored, tmp_path):
    paths, _ = stored
    before, old = rows(spark, paths), files(paths.history) | files(paths.landing)
    erase_buyers(spark, paths, ["70"], str(tmp_path / "request"))
    after, new = rows(spark, paths), files(paths.history) | files(paths.landing)
    key = ("1", dt.date(2024, 1, 1))
    assert before[key]["buyer_id"] == "70" and after[key]["buyer_id"] is None
    assert after[key]["hash_diff"] == after[key]["fresh"] != before[key]["hash_diff"]
    changed = {"buyer_id", "hash_diff", "fresh"}
    assert {k: v for k, v in after[key].items() if k not in changed} == {k: v for k, v in before[key].items() if k not in changed}
    assert {k: v for k, v in after.items() if k != key} == {k: v for k, v in before.items() if k != key}
    gone = {str(p.parent) for p in old - new}
    assert len(gone) == 3 and all(d.endswith(("valid_from=2024-01-01", "day=01", "export=full")) for d in gone)
    for file in new:
        assert spark.read.parquet(str(file)).where("buyer_id = '70'").isEmpty()
    erase_buyers(spark, paths, ["70"], str(tmp_path / "again"))
    assert files(paths.history) | files(paths.landing) == new


def test_a_stopped_erasure_is_finished_from_its_work_folder(spark, stored, tmp_path, monkeypatch):
    paths, log = stored

    def stop(df, root, columns):  # as if the writer had died after removing the old rows
        df.where(F.lit(False)).write.mode("overwrite").parquet(f"{root}/year=2024/month=01/day=01")
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "replace_partitions", stop)
        with pytest.raises(OSError):
            erase_buyers(spark, paths, ["70"], str(tmp_path / "request"))
    erase_buyers(spark, paths, ["70"], str(tmp_path / "request"))
    landed = spark.read.parquet(f"{paths.landing}/{TABLE}").select("purchase_id", "buyer_id").collect()
    assert sorted(map(tuple, landed), key=str) == sorted([("1", None), ("1", "71"), ("2", "070"), ("3", None)], key=str)


def test_most_active_buyers(spark, stored):
    assert most_active_buyers(stored[1], 2) == ["70", "070"]
