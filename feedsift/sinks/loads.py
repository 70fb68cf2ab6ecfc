"""Exactly-once writes to multiple Parquet tables: stage, commit, then publish.

Retrying a plain append duplicates rows, and an interrupted overwrite loses data. To avoid both, a
:class:`Load` writes all new rows to a staging directory and adds them to the tables only on commit.

Rewrites are copy-on-write: existing files are untouched and the catalog points to a new directory.
"""

import dataclasses
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.files import join
from feedsift.operators.joins import fits_broadcast
from feedsift.scratch import discard, materialize_and_measure
from feedsift.session import SKEW_JOIN_SETTINGS, session_settings
from feedsift.sinks.journal import LOADS_FOLDER, Journal
from feedsift.sinks.manifest import manifest_table, find_new_files
from feedsift.sinks.tables import Table, table_reference

logger = logging.getLogger(__name__)

# Column holding each row's destination table name in a fan-out.
DESTINATION = "destination"

# Sentinel load ID: load each input file exactly once, however the files are batched.
EACH_FILE_ONCE = "each file once"

# The target directory for each staged partition, and the DDL statements that update the catalog.
_Placement = tuple[dict[str, str], list[str]]


class Load:
    """A set of table appends and rewrites in one database, committed together exactly once.

    Pass a ``load_id`` if the same input may be retried, and stage only the rows returned by
    :meth:`outstanding`. A table must have no concurrent writers while it is being rewritten.
    """

    def __init__(self, tables: Sequence[Table], load_id: str | None = None):
        self._database = tables[0].database
        self._files = self._database.files
        self._tables = {table.name: table for table in tables}
        self._names = sorted(self._tables)
        self._by_file = load_id == EACH_FILE_ONCE
        self._id = uuid.uuid4().hex if load_id is None or self._by_file else load_id
        self._journal = Journal(self._database)
        self._staging = join(
            self._database.location, LOADS_FOLDER, "staging", uuid.uuid4().hex
        )
        # Staging directories by table name and partition.
        self._staged: dict[str, dict[str, list[str]]] = defaultdict(dict)
        self._rewritten: set[tuple[str, str]] = set()
        self._replaced: set[str] = set()
        self._journal.finish_interrupted(lambda table_name: table_name in self._tables)

    @property
    def done(self) -> bool:
        """Whether a load with this ID has been applied to these tables."""
        return self._journal.has(self._id, self._names)

    def outstanding(self, df: DataFrame) -> DataFrame | None:
        """Return the input that has not been loaded yet, or None if nothing is left to load."""
        if self.done:
            logger.info("the load %r was applied before", self._id)
            return None
        if not self._by_file:
            return df
        manifest = manifest_table(self._database)
        if not (new_files := find_new_files(df, manifest, self._names)):
            return None
        self.append(manifest, df.sparkSession.createDataFrame(new_files).coalesce(1))
        return df.filter(
            F.col("_metadata.file_path").isin(new_files["path"].to_pylist())
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage an append and return the staged rows, which are readable until the commit."""
        staging_dir = self._write_rows_of(table, df)
        self._add_staged(table, table, staging_dir)
        return self._database.spark.read.schema(table.schema).parquet(staging_dir)

    def fan_out(
        self,
        df: DataFrame,
        layout: Table,
        open_table: Callable[[str], Table] | None = None,
    ) -> None:
        """Stage each row for the table named in its ``destination`` column, in a single pass.

        ``df`` contains the columns of all destination tables, and each table reads only its own.
        Each table must be unpartitioned or partitioned by a prefix of the partition columns of
        ``layout``. ``open_table`` resolves destinations that were unknown when the load began.
        """
        staging_dir = self._write(
            layout.with_partition_columns(df), DESTINATION, *layout.partition_by
        )
        for subdir in self._files.names(staging_dir):
            table_name = subdir.removeprefix(f"{DESTINATION}=")
            table = self._tables.get(table_name) or open_table(table_name)
            if (
                list(table.partition_by)
                != list(layout.partition_by)[: len(table.partition_by)]
            ):
                raise ValueError(
                    f"tables {table.name} and {layout.name} differ in partitioning"
                )
            self._add_staged(table, layout, join(staging_dir, subdir))

    def rewrite(
        self,
        table: Table,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> str | None:
        """Stage an overwrite of only the given partitions, applying ``transform`` to their rows.

        Returns the staging directory so the new rows can be validated before the commit, or None
        if ``partitions`` is empty.
        """
        if not partitions:
            return None
        staging_dir = self._write_rows_of(table, transform(table.read(partitions)))
        unexpected_partitions = set(
            self._files.descend(staging_dir, len(table.partition_by))
        ) - set(partitions)
        if unexpected_partitions:
            raise ValueError(
                f"the rewrite of {table.name} has rows for {sorted(unexpected_partitions)} too"
            )
        for partition in partitions:
            self._files.make_folder(join(staging_dir, partition))
            self._rewritten.add((table.name, partition))
        self._add_staged(table, table, staging_dir)
        return staging_dir

    def replace(self, table: Table, df: DataFrame) -> str:
        """Stage a full table replacement, which may change the schema or partitioning.

        Returns the staging directory, as :meth:`rewrite` does.
        """
        if self._database.kind_of(table.name) != "EXTERNAL":
            raise ValueError(
                f"{table.name} is no external table, so replacing it would erase it"
            )
        staging_dir = self._write_rows_of(table, df)
        self._staged[table.name] = {}
        self._add_staged(table, table, staging_dir)
        self._replaced.add(table.name)
        return staging_dir

    def delete(self, table: Table, df: DataFrame, key_cols: list[str]) -> None:
        """Stage a delete by key of the rows in ``df``, which must come from the table.

        Only the affected partitions are rewritten, with no shuffle if the keys can be broadcast.
        """
        delete_keys_df, partitions = materialize_and_measure(
            table.with_partition_columns(df)
            .select(*key_cols, *table.partition_by)
            .distinct(),
            F.collect_set(table.partition_name()),
        )

        def apply_deletes(existing_df: DataFrame) -> DataFrame:
            if fits_broadcast(delete_keys_df):
                return existing_df.join(
                    F.broadcast(delete_keys_df), key_cols, "left_anti"
                )
            return table.clustered(
                existing_df.join(delete_keys_df, key_cols, "left_anti")
            )

        self.rewrite(table, partitions, apply_deletes)
        discard(delete_keys_df)

    def commit(self) -> None:
        """Commit all staged changes and publish them to their tables."""
        moves, statements = [], []
        for table_name, staged in self._staged.items():
            plan_placement = (
                self._place_table
                if table_name in self._replaced
                else self._place_partitions
            )
            target_dirs, table_statements = plan_placement(
                self._tables[table_name], list(staged)
            )
            moves += [
                (path, target_dirs[partition])
                for partition in staged
                for path in staged[partition]
            ]
            statements += table_statements
        self._journal.apply(self._id, self._names, moves, statements)
        self._files.remove_own(self._staging)

    def forget(self) -> None:
        """Delete the :meth:`commit` record. Call only once the load can no longer be retried."""
        self._journal.forget(self._id, self._names)

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        staging_dir = join(self._staging, uuid.uuid4().hex)
        with session_settings(df.sparkSession, SKEW_JOIN_SETTINGS):
            df.write.parquet(staging_dir, partitionBy=list(partition_by))
        return staging_dir

    def _write_rows_of(self, table: Table, df: DataFrame) -> str:
        df = table.with_partition_columns(df).select(
            *table.schema.names, *table.partition_by
        )
        return self._write(df, *table.partition_by)

    def _add_staged(self, table: Table, layout: Table, staging_dir: str) -> None:
        self._tables[table.name] = table
        for path in self._files.descend(staging_dir, len(layout.partition_by)):
            partition = "/".join(path.split("/")[: len(table.partition_by)])
            self._staged[table.name].setdefault(partition, []).append(
                join(staging_dir, path)
            )

    def _place_partitions(self, table: Table, partitions: list[str]) -> _Placement:
        """Plan partition locations, reusing directories except for new or rewritten partitions."""
        existing_dirs = table.folders(partitions)
        new_dirs = {
            partition: self._database.new_folder(table.name)
            for partition in partitions
            if partition not in existing_dirs
            or (table.name, partition) in self._rewritten
        }
        return existing_dirs | new_dirs, table.relocation(new_dirs, existing_dirs)

    def _place_table(self, table: Table, partitions: list[str]) -> _Placement:
        """Plan a table swap: build the replacement under a temporary name, then rename it."""
        temp_table = dataclasses.replace(table, name=f"draft_{uuid.uuid4().hex}")
        table_dir = self._database.new_folder(table.name)
        new_dirs = {
            partition: self._database.new_folder(table.name)
            for partition in partitions
            if partition
        }
        return new_dirs | {"": table_dir}, [
            temp_table.definition(table_dir),
            *temp_table.relocation(new_dirs, ()),
            f"DROP TABLE IF EXISTS {table_reference(table.name)}",
            f"ALTER TABLE {table_reference(temp_table.name)} RENAME TO {table_reference(table.name)}",
        ]


def append_once(table: Table, df: DataFrame, load_id: str | None = None) -> None:
    """Append rows in one all-or-nothing commit, unless this load ID was already applied."""
    load = Load([table], load_id)
    if (df := load.outstanding(df)) is not None:
        load.append(table, df)
        load.commit()
