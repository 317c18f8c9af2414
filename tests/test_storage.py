"""Tests for table storage under retries and failures, and for scratch directory selection."""

from contextlib import ExitStack
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.session import run_concurrently
from encore.storage import clustered, keyed_table, scratch
from encore.storage.clustered import ClusteredTables, write_clustered
from encore.storage.keyed_table import KeyedTable
from encore.storage.locations import Location
from encore.storage.scratch import (
    materialize,
    rolling_table,
    scratch_scope,
    get_shared_folder,
)
from encore.storage.store import StoredTable
from tests.support import rows_of, count_scanned_rows, table


def make_key_value_df(spark, **values):
    return table(spark, "key string, v int", *values.items())


def test_part_write_overwrites_only_that_part_and_full_write_overwrites_table(
    spark, folder
):
    store = StoredTable(folder)
    store.write(make_key_value_df(spark, a=1), "first")
    store.write(make_key_value_df(spark, b=2), "second")
    store.write(make_key_value_df(spark, c=3), "first")
    store.write_once(make_key_value_df(spark, d=4), "second")
    assert rows_of(store.read()) == [("b", 2), ("c", 3)]
    store.write(make_key_value_df(spark))
    assert rows_of(store.read()) == []


@pytest.mark.parametrize("page_rows", [1, 100])
def test_keyed_table_returns_latest_row_per_key(spark, folder, monkeypatch, page_rows):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    monkeypatch.setattr(clustered, "PAGE_ROWS", page_rows)
    store = KeyedTable(folder, "key")
    store.write(make_key_value_df(spark, a=1, b=1, c=1), "z")
    store.write(make_key_value_df(spark, a=2, b=2), "y")
    store.write(make_key_value_df(spark, a=3, d=3), "x")
    store.write(make_key_value_df(spark))
    expected = [("a", 3), ("b", 2), ("c", 1), ("d", 3)]
    assert rows_of(store.read()) == expected
    store.compact()
    store.write_once(make_key_value_df(spark, a=9), "y")
    assert rows_of(store.read()) == expected
    assert (
        rows_of(store.read(keys=make_key_value_df(spark, a=0, b=0, absent=0)))
        == expected[:2]
    )


@pytest.mark.parametrize(
    "max_ranges, max_zones, share", [(1024, 1 << 16, 0.15), (2, 50, 1)]
)
def test_key_lookup_of_any_size_prunes_files_and_pages(
    spark, folder, configure, monkeypatch, max_ranges, max_zones, share
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(clustered, "MAX_RANGES", max_ranges)
    monkeypatch.setattr(clustered, "MAX_ZONES", max_zones)
    monkeypatch.setattr(clustered, "RANGES_PER_SCAN", 4)
    key_expr = "IF(id = 7, NULL, concat('é', lpad(least(id, 195000), 6, '0'))) AS key"
    df = spark.range(200_000).selectExpr(key_expr, "id")
    write_clustered(df, "key", folder / "a table")
    store = ClusteredTables(spark, [folder / "a table"], "key", df.schema)
    expected_ids = [
        *range(20_000, 26_000),
        *range(50_001, 100_000, 5000),
        *range(195_000, 200_000),
    ]
    keys_df = table(spark, "id int", *zip([*expected_ids, 7, -1])).selectExpr(key_expr)
    result_df = store.read(keys_df)
    assert count_scanned_rows(result_df) - len(expected_ids) < share * df.count()
    assert sorted(row.id for row in result_df.collect()) == expected_ids
    assert len(result_df.inputFiles()) < len(store.read().inputFiles())
    assert store.read(keys_df.limit(0)).collect() == []


def test_compaction_rewrites_only_changed_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    store = KeyedTable(folder, "key")
    store.write(
        spark.range(40_000).selectExpr("md5(string(id)) AS key", "int(id) AS v")
    )
    base_files = set(store.read().inputFiles())
    for value in (1, 2):
        store.write(make_key_value_df(spark, a=value))
    store.compact()
    files = set(store.read().inputFiles())
    (new_file,) = files - base_files
    assert base_files < files and rows_of(spark.read.parquet(new_file), "key", "v") == [
        ("a", 2)
    ]
    assert not any(old.path in file for old in store.superseded() for file in files)


@pytest.mark.parametrize("kind", [StoredTable, partial(KeyedTable, key="key")])
def test_write_cost_is_independent_of_commit_count(spark, folder, monkeypatch, kind):
    store, calls = kind(folder), []

    def make_spy(name, method):
        def spy(*args):
            result = method(*args)
            calls.append((name, len(result) if name == "names" else 1))
            return result

        return spy

    def measure_write_cost(part):
        calls.clear()
        store.write_once(make_key_value_df(spark, a=1), part)
        return list(calls)

    for name in ("exists", "names", "size", "read_text", "create_text", "replace_text"):
        monkeypatch.setattr(Location, name, make_spy(name, getattr(Location, name)))
    baseline_cost = [measure_write_cost(f"batch-{n}") for n in range(3)][-1]
    for parent in [
        Path(folder),
        *(path for path in Path(folder).iterdir() if path.is_dir()),
    ]:
        for n in range(10, 5000):
            (parent / f"{n:08}-batch-{n}").touch()
    assert measure_write_cost("batch-5000") == baseline_cost


def test_failed_write_leaves_previous_version_readable(spark, folder):
    store = StoredTable(folder)
    with pytest.raises(InputError, match="no finished table"):
        store.read()
    store.write(make_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            spark.range(4).select(F.raise_error("stopped").cast("int").alias("v"))
        )
    make_key_value_df(spark, half=0).write.parquet((folder / "00000007-whole").path)
    assert rows_of(store.read()) == [("a", 1)]
    store.write(make_key_value_df(spark, a=2))
    assert rows_of(store.read()) == [("a", 2)]
    assert [Path(old).name[:8] for old in store.superseded()] == [
        f"{n:08}" for n in (1, 2, 7)
    ]


def test_write_does_not_delete_existing_files(spark, folder):
    store = StoredTable(folder)
    store.write(make_key_value_df(spark, a=1))
    Path(folder / "notes.txt").write_text("kept")
    before = set(Path(folder).rglob("*"))
    store.write(make_key_value_df(spark, a=2))
    assert before < set(Path(folder).rglob("*"))


def test_rejects_path_traversal_in_part_name(spark, folder):
    with pytest.raises(InputError):
        StoredTable(folder).write(make_key_value_df(spark, a=1), "../elsewhere")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Location(spark, df.inputFiles()[0]).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark) as retain, rolling_table(spark) as checkpoint:
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        first_df = checkpoint(scoped_df)
        result_df = retain(checkpoint(first_df))
        assert exists(scoped_df) and not exists(first_df)
    assert exists(outer_df) and not exists(scoped_df) and result_df.count() == 3


def test_overlapping_jobs_restore_shuffle_cleanup_config(spark):
    before = spark.conf.get(scratch.SHUFFLE_CLEANUP_OPTION)
    with ExitStack() as second_job:
        with scratch.releasing_shuffles(spark):
            second_job.enter_context(scratch.releasing_shuffles(spark))
        assert spark.conf.get(scratch.SHUFFLE_CLEANUP_OPTION) == "true"
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_OPTION) == before == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
