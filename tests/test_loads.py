"""Test that loads are applied exactly once and in full, wherever they are interrupted."""

import pytest
from pyspark.sql import functions as F

from feedsift.files import Files
from feedsift.sinks.loads import DESTINATION, Load, append_once
from feedsift.sinks.tables import WHOLE_TABLE, Database, Table
from feedsift.streaming.runner import append_stream, await_termination
from tests.support.builders import message, messages
from tests.support.compare import collect_tuples
from tests.support.failures import reopen_in_new_catalog, interrupted_after


def open_tables(database: Database) -> tuple[Table, Table]:
    partition_exprs = {"tens": F.floor(F.col("id") / 10)}
    return database.table("source", "id bigint", partition_exprs), database.table(
        "target", "id bigint"
    )


def read_ids(table: Table) -> list[int]:
    return sorted(value for (value,) in collect_tuples(table.read()))


def move_small_ids(source: Table, target: Table) -> None:
    """Move ids below 15 to `target`, emptying one source partition and part of another."""
    load = Load([source, target], "the move")
    if not load.done:
        to_move_df = source.read().filter("id < 15")
        load.append(target, to_move_df.repartition(2))
        load.rewrite(
            source, source.partitions_of(to_move_df), lambda df: df.filter("id >= 15")
        )
        load.commit()


@pytest.fixture
def tables(spark, database) -> tuple[Table, Table]:
    source, target = open_tables(database)
    append_once(source, spark.range(30, numPartitions=1))
    append_once(target, spark.range(99, 100, numPartitions=1))
    return source, target


@pytest.mark.parametrize(
    ("owner", "method", "calls", "catalog_survives"),
    [
        (Load, "append", 1, True),
        (Load, "rewrite", 1, False),
        # Five moves: the commit record, two appended files, one rewritten directory, the record again.
        *((Files, "move", calls, calls % 2 == 0) for calls in range(1, 6)),
        (Database, "alter", 1, True),
        (Database, "alter", 1, False),
    ],
)
def test_interrupted_load_is_applied_exactly_once(
    database, tables, owner, method, calls, catalog_survives
):
    with interrupted_after(owner, method, calls):
        move_small_ids(*tables)
    source, target = open_tables(
        database if catalog_survives else reopen_in_new_catalog(database)
    )
    move_small_ids(source, target)
    assert read_ids(source) == list(range(15, 30))
    assert read_ids(target) == [*range(15), 99]


def test_next_load_completes_interrupted_commit(spark, tables):
    source, target = tables
    with interrupted_after(Files, "move", 2):
        move_small_ids(source, target)
    append_once(source, spark.range(1))
    assert read_ids(source) == [0, *range(15, 30)]
    assert read_ids(target) == [*range(15), 99]


def test_rewrite_preserves_other_partitions_and_superseded_files(tables, tmp_path):
    source, _ = tables
    input_files_before = set(source.read().inputFiles())
    disk_files_before = set(tmp_path.rglob("*.parquet"))
    untouched_dir = source.folders(["tens=2"])["tens=2"].rpartition("/")[2]
    move_small_ids(*tables)
    assert input_files_before & set(source.read().inputFiles()) == {
        file for file in input_files_before if untouched_dir in file
    }
    assert disk_files_before < set(tmp_path.rglob("*.parquet"))


def test_new_session_reads_latest_rewrites(database, tables):
    move_small_ids(*tables)
    load = Load(tables)
    load.rewrite(tables[1], WHOLE_TABLE, lambda df: df.filter("id = 99"))
    load.commit()
    source, target = open_tables(reopen_in_new_catalog(database))
    assert (read_ids(source), read_ids(target)) == (list(range(15, 30)), [99])


def test_append_uses_partition_location_from_catalog(spark, database, tables, tmp_path):
    source, _ = tables
    spark.range(5, 6).write.parquet(str(tmp_path / "moved"))
    partition = f"{database.qualified('source')} PARTITION (tens = 0)"
    spark.sql(f"ALTER TABLE {partition} SET LOCATION '{tmp_path / 'moved'}'")
    append_once(source, spark.range(7, 8))
    assert read_ids(source) == [5, 7, *range(10, 30)]
    assert spark.read.parquet(str(tmp_path / "moved")).count() == 2


def test_reading_table_by_path_does_not_expose_superseded_rows(spark, database, tables):
    move_small_ids(*tables)
    metadata_df = spark.sql(f"DESCRIBE EXTENDED {database.qualified('source')}")
    table_location = metadata_df.filter("col_name = 'Location'").first().data_type
    for path in (
        table_location,
        f"{database.location}/source",
        database.data_folder("source"),
    ):
        reader = spark.read.schema("id bigint")
        assert not database.files.exists(path) or reader.parquet(path).isEmpty()


def test_rewrite_rejects_rows_outside_target_partitions(tables):
    source, _ = tables
    with pytest.raises(ValueError, match="tens=1"):
        Load([source]).rewrite(
            source, ["tens=0"], lambda df: df.selectExpr("id + 1 AS id")
        )


def test_append_is_idempotent_per_load_id_and_table(spark, tables):
    for table in (*tables, *tables):
        append_once(table, spark.range(50, 51), "nightly/7")
    assert [read_ids(table).count(50) for table in tables] == [1, 1]


def test_fan_out_writes_to_partitioned_and_unpartitioned_tables(spark, tables):
    source, target = tables
    destination = F.when(F.col("id") % 2 == 0, "source").otherwise("target")
    load = Load(tables)
    load.fan_out(spark.range(30, 60, 5, 1).withColumn(DESTINATION, destination), source)
    load.commit()
    assert (read_ids(source)[30:], read_ids(target)) == ([30, 40, 50], [35, 45, 55, 99])


def test_streaming_sink_table_rejects_batch_loads(
    spark, database, inbox, stream_options
):
    inbox.deliver(message("x"))
    await_termination(append_stream(inbox.stream(), database, "raw", stream_options))
    messages_df = messages(spark, message("y"))
    with pytest.raises(ValueError, match="belongs to a stream"):
        append_once(database.table("raw", messages_df.schema), messages_df)
