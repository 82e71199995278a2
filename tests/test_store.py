"""Check that writes to stored tables are atomic."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.runtime import ParallelTasks, materialize, get_shared_folder
from martwright.sources.store import Store, range_partitioning
from martwright.sources.tables import MissingTable
from tests.support.compare import assert_rows_equal
from tests.support.datasets import create_df
from tests.support.sessions import Crash


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id int, text string", rows)


def test_unwritten_table_is_reported_missing(store):
    assert not store.exists("t") and store.mark("t") is None
    with pytest.raises(MissingTable):
        store.read("t")


def test_replacing_table_from_itself_keeps_earlier_snapshot_readable(store, pairs):
    store.replace("t", pairs((1, "a")))
    snapshot_df = store.read("t")
    store.replace("t", snapshot_df.withColumn("id", F.col("id") + 1))
    assert_rows_equal(store.read("t"), [(2, "a")])
    assert_rows_equal(snapshot_df, [(1, "a")])


def test_failed_write_is_not_visible(spark, store, pairs):
    store.replace("t", pairs((1, "a")), mark=1)
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "int(id)", "string(1 div (3 - id))"
    )
    with pytest.raises(PySparkException):
        store.append("t", failing_df.toDF("id", "text"), mark=2)
    reopened_store = Store(spark, store.root)
    assert reopened_store.mark("t") == 1
    assert_rows_equal(reopened_store.read("t"), [(1, "a")])


def test_upsert_replaces_all_rows_with_matching_keys(spark, store, pairs):
    store.replace("t", pairs((1, "a"), (2, "b"), (2, "c")))
    store.upsert("t", pairs((2, "d"), (3, "e"), (3, "f")), ["id"])
    store.upsert("t", pairs((3, "g")), ["id"])
    store.upsert("t", pairs(), ["id"])
    assert_rows_equal(
        Store(spark, store.root).read("t"), [(1, "a"), (2, "d"), (3, "g")]
    )


def test_watermark_survives_append_and_compaction_but_not_replace(store, pairs):
    store.append("t", pairs((1, "a")), mark=0)
    store.append("t", pairs((2, "b")))
    store.rewrite("t")
    assert store.mark("t") == 0 and len(store.folders("t")) == 1
    store.replace("t", pairs())
    assert store.mark("t") is None


def test_upsert_rewrites_only_affected_partitions(spark, store, pairs, capsys):
    rows = [(None, "a"), (1, "b"), (11, "c"), (12, "d"), (-25, "e")]
    store.replace("t", pairs(*rows), partitioning=range_partitioning("id", 10, 4))
    folders_before = set(store.folders("t"))
    store.upsert("t", pairs((12, "f"), (31, "g")), ["id"])
    assert (
        len(folders_before - set(store.folders("t"))) == 1
        and len(store.folders("t")) == 4
    )
    expected = [*rows[:3], rows[4], (12, "f"), (31, "g")]
    assert_rows_equal(spark.read.parquet(*store.folders("t")), expected)
    assert_rows_equal(store.read("t", near=pairs((19, ""))), [(11, "c"), (12, "f")])
    assert_rows_equal(store.read("t", near=pairs()), [])
    store.read("t").explain()
    assert not re.search("Join|Sort|Exchange", capsys.readouterr().out)


def test_transaction_commits_atomically_or_rolls_back(store, pairs):
    store.replace("a", pairs((1, "old")))
    with pytest.raises(Crash), store.together() as transaction:
        transaction.replace("a", pairs((1, "lost")))
        raise Crash
    with store.together() as transaction:
        transaction.forget("a")
        transaction.append("b", pairs((2, "drafted")))
        store.append("b", pairs((3, "direct")))
        assert not transaction.exists("a")
        assert_rows_equal(store.read("a"), [(1, "old")])
    assert not store.exists("a")
    assert_rows_equal(store.read("b"), [(2, "drafted"), (3, "direct")])


def test_reader_finds_latest_of_many_commits(spark, store):
    reader = Store(spark, store.root)
    for watermark in range(1, 40):
        store.advance("t", watermark)
        assert (
            watermark % 13
            or reader.mark("t") == Store(spark, store.root).mark("t") == watermark
        )


def test_split_writes_target_and_quarantine_even_when_one_is_empty(store, pairs):
    df = pairs((1, "a"), (2, "b"))
    store.split(df, F.col("id") > 1, ("good", ["id"]), ("bad", ["id", "text"]))
    assert_rows_equal(store.read("good"), [(1,)])
    assert_rows_equal(store.read("bad"), [(2, "b")])
    store.split(df, F.lit(False), ("good", ["id"]), ("bad", ["id", "text"]))
    assert_rows_equal(store.read("bad"), [])


def test_concurrent_appends_are_all_committed(spark, store, pairs):
    rows = [(row_id, "x") for row_id in range(12)]
    with ParallelTasks(spark) as tasks:
        for row in rows:
            tasks.submit(store.append, "appended", pairs(row))
    assert_rows_equal(store.read("appended"), rows)


def test_task_error_is_raised_after_other_tasks_finish(spark):
    with pytest.raises(ZeroDivisionError), ParallelTasks(spark) as tasks:
        tasks.submit(lambda: 1 / 0)
        count_future = tasks.submit(spark.range(3).count)
    assert count_future.result(timeout=0) == 3


def test_materialize_writes_to_shared_folder(spark):
    folder_uri = Path(get_shared_folder(spark).removeprefix("file:")).as_uri()
    assert all(
        file.startswith(folder_uri) for file in materialize(spark.range(3)).inputFiles()
    )
