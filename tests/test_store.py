"""Tests for the table store, CSV I/O and the shared workspace folder."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quarterlight.errors import (
    ConcurrentWriteError,
    InvalidInputError,
    MissingInputError,
)
from quarterlight.sources.delimited import read_csv, read_large_csv
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.partitions import PartitionSpec
from quarterlight.sources.store import (
    Append,
    Delete,
    Replace,
    Store,
    Upsert,
    csv_export,
)
from quarterlight.sources.workspace import make_unique_path, get_shared_folder, staged
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.faults import reopen_store
from tests.sessions import session_settings


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        pairs, "id long, value string"
    ).coalesce(1)


def test_changes_apply_in_order(store, rows):
    store.commit(Append("t", rows((1, "a"), (2, "b"), (2, "b"), (3, "c"))))
    store.commit(
        Upsert("t", rows((2, None), (4, "d")), key=["id"]),
        Delete("t", rows((1, ""), (4, "")).select("id")),
        Append("t", rows((1, "back"))),
    )
    assert to_sorted_tuples(reopen_store(store)["t"]) == [
        (1, "back"),
        (2, None),
        (3, "c"),
    ]


def test_failed_commit_publishes_none_of_its_changes(store, rows):
    store.put("t", rows((1, "a")))
    failing_df = rows((1, "a")).selectExpr("id", "string(raise_error('lost')) AS value")
    with pytest.raises(Exception, match="lost"):
        store.commit(
            Replace("t", rows((2, "b"))),
            Append("other", failing_df),
            notes={"done": True},
        )
    for view in (store, reopen_store(store)):
        assert (to_sorted_tuples(view["t"]), "other" in view, view.note("done")) == (
            [(1, "a")],
            False,
            None,
        )


def test_task_retries_do_not_write_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    stored_df = store.put(
        "t",
        spark.range(50_000, numPartitions=2).mapInArrow(fail_first_attempt, "id long"),
    )
    assert stored_df.count() == stored_df.distinct().count() == 50_000


def test_earlier_reads_and_versions_stay_valid(store, rows):
    snapshot_df = store.put("t", rows((1, "a")))
    version = store.version
    store.put("other", rows())
    assert store.last_change(["t"]) == version
    store.put("t", rows((2, "b")))
    assert (
        to_sorted_tuples(snapshot_df)
        == to_sorted_tuples(store.as_of(version)["t"])
        == [(1, "a")]
    )


def test_concurrent_write_fails_without_overwriting_first_commit(store, rows):
    concurrent_store = reopen_store(store)
    store.put("t", rows((1, "a")))
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.put("t", rows((2, "b")))
    assert to_sorted_tuples(reopen_store(store)["t"]) == [(1, "a")]


def test_empty_upsert_creates_table_and_later_empty_changes_are_noops(store, rows):
    store.commit(Upsert("t", rows(), key=["id"]))
    version = store.version
    store.commit(Upsert("t", rows(), key=["id"]), Delete("t", rows()))
    assert (store["t"].columns, store.version) == (["id", "value"], version)


def test_error_lists_missing_tables(store):
    with pytest.raises(MissingInputError, match="first, second"):
        store.require(["first", "second"])


def test_changes_rewrite_only_affected_partitions(store, rows, as_if_large):
    rng = random.Random(2)
    expected = {row_id: str(rng.random()) for row_id in range(4000)}
    initial_files = set(
        store.put(
            "t", rows(*expected.items()), layout=PartitionSpec(["id"], "id div 1000")
        ).inputFiles()
    )
    for iteration in range(6):
        changed = {
            row_id: f"turn {iteration}" for row_id in rng.sample(range(-3, 4), 3)
        }
        if iteration % 3 == 1:
            store.commit(Delete("t", rows(*changed.items()).select("id")))
            expected = {
                row_id: value
                for row_id, value in expected.items()
                if row_id not in changed
            }
        else:
            store.commit(
                Upsert(
                    "t",
                    rows(*changed.items()),
                    key=["id"],
                    removed=rows((10 + iteration, "")).select("id"),
                )
            )
            expected = {
                row_id: value
                for row_id, value in (expected | changed).items()
                if row_id != 10 + iteration
            }
        assert to_sorted_tuples(reopen_store(store)["t"]) == sorted(expected.items())
    assert initial_files - set(store["t"].inputFiles()) == {
        name for name in initial_files if "/part=0/" in name
    }


def test_csv_export_overwrites_previous_export_using_fixed_file_names(
    spark, store, tmp_path
):
    store = Store(spark, store.root, output=tmp_path / "out")
    export_dir = tmp_path / "out" / "numbers"
    store.commit(csv_export("numbers", spark.range(30, numPartitions=3)))
    (export_dir / "_notes.txt").write_text("mine")
    store.commit(csv_export("numbers", spark.range(4, numPartitions=2)))
    contents = {path.name: path.read_text() for path in export_dir.glob("[!.]*.*")}
    expected_parts = {
        "part-00000.csv": "id\n0\n1\n",
        "part-00001.csv": "id\n2\n3\n",
        "part-00002.csv": "",
    }
    assert contents == {**expected_parts, "_notes.txt": "mine"}
    assert read_csv(spark, str(export_dir)).count() == 4 and list(
        export_dir.parent.iterdir()
    ) == [export_dir]


@pytest.mark.parametrize("text", ['a,"b"', "two\nlines"], ids=["one line", "two lines"])
def test_large_csv_file_is_read_into_multiple_partitions(spark, store, rows, text):
    store.commit(csv_export("texts", rows(*((row_id, text) for row_id in range(5000)))))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        csv_df = read_large_csv(spark, store.location("texts"))
        assert csv_df.rdd.getNumPartitions() >= min(
            4, spark.sparkContext.defaultParallelism
        )
        assert to_sorted_tuples(csv_df) == sorted(
            (str(row_id), text) for row_id in range(5000)
        )


def test_changes_to_adopted_table_do_not_modify_source_file(spark, store, odd_dir):
    folder = TableFolder(spark, odd_dir)
    source_path = Path(folder.path("source_file"))
    original_bytes = source_path.read_bytes()
    store.adopt(folder, ["source_file"])
    store.commit(Delete("source_file", spark.range(5).toDF("source_file_id")))
    assert (
        to_sorted_tuples(store["source_file"], "source_file_id"),
        source_path.read_bytes(),
    ) == ([(5,)], original_bytes)


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip(spark, store, rows, separator):
    texts = [
        None,
        "",
        " padded ",
        'a;b,"c"',
        "two\nlines\r\nand\rmore",
        "\\",
        '"',
        "#",
        "é你",
        "null",
    ]
    texts += ["a\rb", "ends\r", "\r\n", "a\0b", "\0", "\ufeffmark", "x" * 300_000]
    expected_df = rows(*enumerate(texts))
    store.commit(csv_export("texts", expected_df, separator))
    assert_same_rows(
        read_csv(spark, store.location("texts"), expected_df.schema, separator),
        expected_df,
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises_error(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_staging_cleanup_removes_only_staged_files(spark, rows):
    sibling_path = make_unique_path(spark, "neighbour")
    rows((1, "a")).write.parquet(sibling_path)
    with staged(rows((1, "a"), (2, "b")), ["value"]) as staged_df:
        assert to_sorted_tuples(staged_df) == [(1, "a"), (2, "b")]
        staged_files = [
            Path(name.removeprefix("file://")) for name in staged_df.inputFiles()
        ]
        assert all(path.exists() for path in staged_files)
    assert (
        not any(path.exists() for path in staged_files) and Path(sibling_path).exists()
    )


def test_large_file_rewrite_shuffles_only_rows_with_affected_keys(spark, store):
    df = spark.range(160_000, numPartitions=2).selectExpr(
        "id div 2 AS owner", "id", "'old' AS value"
    )
    df = df.withColumn("owner", F.nullif("owner", F.lit(9)))
    store.commit(Append("t", df, layout=PartitionSpec(["owner"], "hash(owner)")))
    updates_df = spark.createDataFrame(
        [(2, 4, "new")], "owner long, id long, value string"
    )
    store.commit(
        Upsert(
            "t",
            updates_df,
            key=["owner", "id"],
            removed=df.filter("id = 7").select("owner", "id"),
        )
    )
    assert_same_rows(store["t"], df.filter("id NOT IN (4, 7)").union(updates_df))
    file_stats_df = (
        store["t"]
        .groupBy(F.input_file_name())
        .agg(F.expr("any(owner IN (2, 3)) AS gathered"), F.count("*"))
    )
    assert (
        sum(
            count
            for _, has_affected_keys, count in file_stats_df.collect()
            if has_affected_keys
        )
        == 3
    )
