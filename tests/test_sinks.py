"""Load folders, keyed tables and evolving tables write each load atomically and idempotently."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.operators.contracts import Contract, ContractError
from millrace.sinks.folders import LoadFolder, append_split, load_name
from millrace.sinks.keyed import KeyedTable, list_superseded_folders
from millrace.sinks.tables import open_table
from millrace.sources.scans import advance_high_water_mark
from millrace.storage import CHECKPOINT_DIR_KEY, create_scratch_dir
from tests.support import assert_same_rows, at, create_df, collect_rows

KEY_VALUE_SCHEMA = "key int, value int"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    folder = LoadFolder(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(100).filter(
        F.coalesce(F.assert_true(F.col("id") < 99), F.lit(True))
    )
    with pytest.raises(PySparkException):
        folder.append(failing_df, "first")
    assert folder.loads() == [] and collect_rows(folder.read()) == []
    assert [
        folder.append(spark.range(2), load_id)
        for load_id in ("first", "first", "second")
    ] == [2, 0, 2]
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("id"), zip([0, 0, 1, 1]))


def test_lookup_prunes_loads_outside_batch_time_range(spark, tmp_path):
    def create_time_df(*seconds):
        return create_df(spark, "time timestamp", zip(map(at, seconds)))

    folder = LoadFolder(spark, str(tmp_path), "time timestamp", along="time")
    for load_id, df in {
        "early": create_time_df(0, 9),
        "touching": create_time_df(5, 10),
        "empty": create_time_df(),
    }.items():
        folder.append(df, load_id)
    LoadFolder(spark, str(tmp_path), "time timestamp").append(
        create_time_df(20, 21), "unnoted"
    )
    in_range_df = folder.near(create_time_df(10, 20))
    assert_same_rows(in_range_df, [(at(10),), (at(20),)])
    assert {Path(file).parent.name for file in in_range_df.inputFiles()} == {
        "_load=touching",
        "_load=unnoted",
    }
    assert collect_rows(folder.near(create_time_df())) == []


def test_load_name_rejects_path_traversal():
    with pytest.raises(ValueError, match="load name"):
        load_name("../other")


def test_append_split_completes_partial_write_on_retry(spark, tmp_path):
    outputs = {
        side: LoadFolder(spark, str(tmp_path / side), "id int")
        for side in ("left", "right")
    }
    df = create_df(
        spark,
        "id int, side string",
        [(1, "left"), (2, "right"), (3, "neither"), (4, None)],
    )
    append_split(df, "side", {"left": outputs["left"]}, "load")
    append_split(df, "side", outputs, "load")
    assert [collect_rows(output.read()) for output in outputs.values()] == [
        [(1,)],
        [(2,)],
    ]


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    rng = random.Random(3)
    snapshots = [{}]
    for load_id in range(7):
        changes = {
            key: rng.choice((load_id, load_id, None))
            for key in rng.sample([None, *range(6)], 4)
        }
        table.merge(
            create_df(spark, KEY_VALUE_SCHEMA, changes.items()),
            str(load_id),
            keep_when=F.isnotnull("value"),
        )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value is not None
            }
        )
    assert table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(1, 99)]), "0") == 0

    superseded = list_superseded_folders(spark, str(tmp_path))
    assert len(superseded) == 4
    for file in (file for folder in superseded for file in Path(folder).iterdir()):
        file.write_bytes(b"")
    assert_same_rows(table.read(), snapshots[-1].items())
    assert_same_rows(table.read(before="6"), snapshots[-2].items())


def test_stale_update_does_not_overwrite_newer_row_or_restore_deleted_key(
    spark, tmp_path
):
    schema = f"{KEY_VALUE_SCHEMA}, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], version=["version"], fan_in=2
    )
    for load_id, rows in enumerate(
        [[(1, 10, 5), (2, None, 5)], [(3, 30, 1)], [(1, 11, 4), (2, 21, 4), (3, 31, 4)]]
    ):
        table.merge(
            create_df(spark, schema, rows), str(load_id), keep_when=F.col("value") > 0
        )
    assert_same_rows(table.read(), [(1, 10, 5), (3, 31, 4)])


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    new_rows = [(1, None), (2, 21), (4, 40)]
    table.merge(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, 20), (3, 30)]), "old"
    )
    assert (
        table.replace(table.read(), create_df(spark, KEY_VALUE_SCHEMA, new_rows), "new")
        == 3
    )
    assert_same_rows(table.read(), new_rows)


@pytest.fixture(params=["folder", "database"])
def tables(request, tmp_path, database):
    return database if request.param == "database" else str(tmp_path)


def test_admit_creates_table_and_adds_nullable_columns(spark, tables):
    initial_schema = "id bigint NOT NULL"
    evolved_schema = "id bigint NOT NULL, humidity int"
    open_table(spark, tables, "readings").admit(Contract.parse(initial_schema)).append(
        spark.range(1), "narrow"
    )
    table = open_table(spark, tables, "readings").admit(Contract.parse(evolved_schema))
    assert [
        table.append(create_df(spark, evolved_schema, [(1, 79)]), "wide")
        for _ in range(2)
    ] == [1, 0]
    assert_same_rows(open_table(spark, tables, "readings").read(), [(0, None), (1, 79)])


@pytest.mark.parametrize(
    "record, options, complaint",
    [
        ("id timestamp NOT NULL", {}, "cannot change"),
        ("id bigint NOT NULL, humidity int NOT NULL", {}, "must be optional"),
        ("id bigint NOT NULL, humidity int", {"evolve": False}, "may not gain"),
    ],
)
def test_admit_rejects_incompatible_schema_and_leaves_table_unchanged(
    spark, tables, record, options, complaint
):
    open_table(spark, tables, "readings").admit(Contract.parse("id bigint NOT NULL"))
    with pytest.raises(ContractError, match=complaint):
        open_table(spark, tables, "readings").admit(Contract.parse(record), **options)
    assert open_table(spark, tables, "readings").read().dtypes == [("id", "bigint")]


def test_admit_raises_for_missing_table_when_create_is_disabled(spark, tables):
    with pytest.raises(ContractError, match="no table"):
        open_table(spark, tables, "readings").admit(
            Contract.parse("id bigint"), create=False
        )


def test_interrupted_export_is_retried_with_original_bounds(spark, tmp_path):
    ranges = []

    def export(since, until):
        ranges.append((since, until))
        if len(ranges) == 2:
            raise ConnectionError
        return 1

    advance_high_water_mark(spark, str(tmp_path), 10, export)
    with pytest.raises(ConnectionError):
        advance_high_water_mark(spark, str(tmp_path), 20, export)
    assert [
        advance_high_water_mark(spark, str(tmp_path), until, export)
        for until in (30, 30, 5)
    ] == [2, 0, 0]
    assert ranges == [(None, 10), (10, 20), (10, 20), (20, 30)]


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    assert create_scratch_dir(spark).path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
