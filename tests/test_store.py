"""Test stored tables: atomic writes, upserts, idempotency and output locations."""

import random
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan
from thermocast.sources import store, workspace
from thermocast.sources.store import Table, read_saved, save

SCHEMA = "id BIGINT, n BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a [table] {of} 100%", SCHEMA, key=["id"])


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert_rows_equal(table.read(), [])


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    table, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGES", 3)
    rng, expected, written = random.Random(0), {}, []
    for step in range(8):
        replaced_keys = rng.sample([1, 2, 3, 4, None], 3)
        updates = {
            key: [(key, step * 10 + i) for i in range(rng.randrange(3))]
            for key in replaced_keys
        }
        new_rows = sum(updates.values(), [])
        assert_rows_equal(
            table.upsert(
                rows(*new_rows), replacing=rows(*((key, 0) for key in replaced_keys))
            ),
            new_rows,
        )
        expected |= updates
        written += new_rows
        assert_rows_equal(table.read(), sum(expected.values(), []))
    assert len(table.current_labels()) <= 4
    assert_rows_equal(read_saved(table.spark, table.path), sum(expected.values(), []))
    assert_rows_equal(table.read_all_changes(), written)


def test_repeated_full_upserts_keep_read_amplification_bounded(
    table, rows, monkeypatch
):
    monkeypatch.setattr(store, "MIN_REWRITE_BYTES", 0)
    for batch_id in range(7):
        table.upsert(rows(*((key, batch_id) for key in range(2000))))
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert_rows_equal(table.read().groupBy("n").count(), [(6, 2000)])


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    table.overwrite(rows((1, 1)))
    snapshot_df = table.read()
    table.upsert(rows((1, 2)))
    table.overwrite(rows((3, 3)))
    assert_rows_equal(snapshot_df, [(1, 1)])
    assert_rows_equal(table.read(), [(3, 3)])


def test_labelled_merge_is_idempotent(table, rows):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table.merge(rows((1, 1), (1, 2), (2, 5)), sum_by_id, "first")
    for _ in range(2):
        assert_rows_equal(
            table.merge(rows((1, 10), (3, 7)), sum_by_id, "second"), [(1, 13), (3, 7)]
        )
    assert_rows_equal(table.read(), [(1, 13), (2, 5), (3, 7)])


def test_appends_are_deduplicated_by_id_across_compactions(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGES", 2)
    log_table = Table(spark, tmp_path, SCHEMA)
    for latest_id in range(5):
        redelivered_df = rows(*[(key, key) for key in range(latest_id + 1)] * 2)
        assert_rows_equal(
            log_table.append(log_table.unseen(redelivered_df, "id")),
            [(latest_id, latest_id)],
        )
    assert len(log_table.current_labels()) == 3
    assert_rows_equal(log_table.read(), [(key, key) for key in range(5)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, rows):
    table.overwrite(rows((1, 1)))
    failing_df = spark.range(4, numPartitions=2).selectExpr(
        "id", "if(id = 3, raise_error('made-up crash'), id) AS n"
    )
    with pytest.raises(PySparkException, match="made-up crash"):
        table.upsert(failing_df, "night")
    assert_rows_equal(table.read(), [(1, 1)])
    table.upsert(rows((2, 2)), "night")
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])


def test_lookup_pushes_down_in_or_range_predicate(table, rows, monkeypatch):
    table.overwrite(rows((1, 1), (2, 2), (3, 3), (None, 4)))
    keys_df = rows((1, 0), (3, 0), (3, 0)).select("id")
    assert "In(id, [1,3])" in get_physical_plan(table.lookup(keys_df))
    assert_rows_equal(table.lookup(keys_df), [(1, 1), (3, 3)])
    assert_rows_equal(table.lookup(rows((None, 0)).select("id")), [(None, 4)])
    monkeypatch.setattr(store, "MAX_PUSHED_VALUES", 1)
    assert "LessThanOrEqual(id,3)" in get_physical_plan(table.lookup(keys_df))
    assert_rows_equal(table.lookup(keys_df), [(1, 1), (3, 3)])


def test_merge_skips_files_of_unrelated_series(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    day_expr = "add_months(DATE '2000-01-01', id DIV 400) AS day"
    monthly_df = spark.range(40_000).selectExpr("id % 400 AS id", day_expr, "1L AS n")
    table = Table(spark, tmp_path, monthly_df.schema, ["id", "day"], clustered=True)
    table.overwrite(monthly_df)

    # Zero out the data pages of unrelated files so that scanning them fails, but keep their footers readable.
    unrelated_files = [
        file
        for file in tmp_path.glob("*/*.parquet")
        if 7 not in pq.read_table(file)["id"].to_pylist()
    ]
    for file in unrelated_files:
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\0")
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    assert len(unrelated_files) == 7

    batch_df = monthly_df.filter("id = 7 AND day = DATE '2003-05-01'")
    assert "LessThanOrEqual(day,2003-05-01)" in get_physical_plan(
        table.lookup(batch_df.select("id", "day"))
    )
    merged_df = table.merge(
        batch_df, lambda df: df.groupBy("id", "day").agg(F.sum("n").alias("n"))
    )
    assert_rows_equal(merged_df, [(7, date(2003, 5, 1), 2)])


def test_label_with_path_traversal_is_rejected(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.upsert(rows((1, 1)), "../elsewhere")


def test_save_replaces_result_without_deleting_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("kept")
    save(rows((1, 1)), tmp_path)
    files = set(tmp_path.rglob("*"))
    save(rows((2, 2)), tmp_path)
    assert_rows_equal(read_saved(spark, tmp_path), [(2, 2)])
    assert files < set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="no saved result"):
        read_saved(spark, tmp_path / "absent")


def test_intermediate_tables_are_materialized_in_shared_folder(spark, rows):
    [file] = workspace.materialize(rows((1, 1))).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_writes_propagate_failure(spark):
    assert workspace.run_concurrent_writes(spark, lambda: "a", lambda: "b") == [
        "a",
        "b",
    ]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrent_writes(spark, lambda: "a", lambda: 1 / 0)
