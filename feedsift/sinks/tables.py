"""Parquet tables in Spark's catalog: create them if missing, validate their schema, append to them.

The catalog is the source of truth for data locations. Each partition is stored in a randomly named
directory that changes on every rewrite, so tables must be read by name and never by path.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsift.files import Files, join
from feedsift.sinks.journal import Journal

# Ordered (name, type) pairs, as in ``DataFrame.dtypes``. Nullability is not included.
Columns = list[tuple[str, str]]

# Partition names for an unpartitioned table: a single partition with an empty name.
WHOLE_TABLE = ("",)

# Database placeholder in persisted DDL, since the directory may be reopened under another name.
_DATABASE_PLACEHOLDER = "`:database`"


class SchemaMismatch(ValueError):
    """Raised when incoming column names, types or order differ from those of an existing table."""

    def __init__(self, table: str, existing: Columns, incoming: Columns):
        super().__init__(
            f"table {table} has ({_ddl(existing)}) but was offered ({_ddl(incoming)})"
        )


@dataclass
class Database:
    """A catalog database and the directory that stores its tables."""

    spark: SparkSession
    name: str
    location: str
    # Table directories allocated by this instance.
    own_folders: set[str] = field(default_factory=set)

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "Database":
        """Open a database, creating it at ``location`` or in Spark's warehouse if it is missing."""
        already_exists = spark.catalog.databaseExists(_quote_identifier(name))
        path = location and Files(spark, location).absolute(location)
        location_clause = f"LOCATION {_quote_literal(path)}" if path else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )
        database = cls(
            spark, name, unquote(spark.catalog.getDatabase(name).locationUri)
        )
        if not already_exists:
            database._restore_catalog()
        Journal(database).finish_interrupted(
            lambda table: not database.has_table(table)
        )
        return database

    @cached_property
    def files(self) -> Files:
        return Files(self.spark, self.location)

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def kind_of(self, table: str) -> str:
        """Return the table type: ``VIEW``, ``EXTERNAL`` or ``MANAGED`` (files deleted on drop)."""
        return self.spark.catalog.getTable(self.qualified(table)).tableType

    def table_names(self, prefix: str = "") -> list[str]:
        """Return the sorted table names that start with ``prefix``."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        names = (table.tableName for table in tables if not table.isTemporary)
        return sorted(name for name in names if name.startswith(prefix.lower()))

    def read(self, table: str) -> DataFrame:
        """Refresh a table and return its current rows."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: Mapping[str, Column] | None = None,
    ) -> "Table":
        """Get or create a table. Raises :class:`SchemaMismatch` if the existing schema differs.

        ``partition_by`` defines trailing partition columns derived from the schema's columns.
        Their values must be dates, numbers or plain words.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = Table(self, name.lower(), schema, dict(partition_by or {}))
        if not self.has_table(name):
            self.files.make_folder(location := self.new_folder(table.name))
            self.alter(table.definition(location))
        elif (
            existing := self.spark.table(self.qualified(name)).dtypes
        ) != table.columns:
            raise SchemaMismatch(self.qualified(name), existing, table.columns)
        return table

    def finish_loads(self, table: str) -> None:
        """Complete any load on a table that was interrupted after its commit record was written."""
        Journal(self).finish_interrupted(lambda name: name == table.lower())

    def data_folder(self, table: str) -> str:
        """Return the root of a table's current and superseded data directories."""
        return join(self.location, "_data", table)

    def new_folder(self, table: str) -> str:
        """Allocate a unique path for new table data."""
        path = join(self.data_folder(table), uuid.uuid4().hex)
        self.own_folders.add(path)
        return path

    def alter(self, *statements: str) -> None:
        """Execute DDL statements, which must refer to tables through :func:`table_reference`.

        Spark's default in-memory catalog is lost when the session ends, so the statements are also
        logged for the next session to replay. Nothing is logged with a persistent metastore.
        """
        self._run(statements)
        if (
            statements
            and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            filename = (
                f"{len(self.files.names(self._script)):09d}-{uuid.uuid4().hex}.json"
            )
            self.files.write_text(join(self._script, filename), json.dumps(statements))

    @property
    def _script(self) -> str:
        return join(self.location, "_catalog")

    def _restore_catalog(self) -> None:
        for filename in self.files.names(self._script):
            self._run(json.loads(self.files.read_text(join(self._script, filename))))

    def _run(self, statements: Collection[str]) -> None:
        for statement in statements:
            self.spark.sql(
                statement.replace(_DATABASE_PLACEHOLDER, _quote_identifier(self.name))
            )


@dataclass
class Table:
    """A table whose partition columns, if any, are derived from its other columns.

    A partition is named by its path, such as ``day=2024-03-04``. An unpartitioned table is treated
    as a single partition with an empty name.
    """

    database: Database
    name: str
    schema: StructType
    partition_by: dict[str, Column]

    @cached_property
    def columns(self) -> Columns:
        """Column names and types as registered in the catalog, including partition columns."""
        if not self.partition_by:
            return [
                (column.name, column.dataType.simpleString()) for column in self.schema
            ]
        empty_df = self.database.spark.range(0).select(
            F.lit(None).cast(self.schema).alias("row")
        )
        return empty_df.select("row.*").withColumns(self.partition_by).dtypes

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) and drop the partition columns."""
        df = self.database.read(self.name)
        if partitions is not None:
            df = df.filter(self.partition_name().isin(list(partitions)))
        return df.drop(*self.partition_by)

    def partition_name(self) -> Column:
        """Return an expression that builds a row's partition name from its partition columns."""
        segments = [
            F.concat_ws("=", F.lit(column), column) for column in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def with_partition_columns(self, df: DataFrame) -> DataFrame:
        """Add any partition columns that are missing from ``df``."""
        existing_cols = df.columns
        return df.withColumns(
            {
                name: expr
                for name, expr in self.partition_by.items()
                if name not in existing_cols
            }
        )

    def rows_by_partition(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        counts = self.with_partition_columns(df).groupBy(*self.partition_by).count()
        counts_by_name = counts.filter(F.col("count") > 0).select(
            self.partition_name(), "count"
        )
        return dict(sorted(counts_by_name.collect()))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the table partitions that the rows of ``df`` belong to."""
        return list(self.rows_by_partition(df))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Large partitions are split."""
        return self.with_partition_columns(df).hint("rebalance", *self.partition_by)

    def partitions(self) -> list[str]:
        """List the partition names registered in the catalog."""
        if not self.partition_by:
            return list(WHOLE_TABLE)
        names_df = self.database.spark.sql(
            f"SHOW PARTITIONS {self.database.qualified(self.name)}"
        )
        return [partition for (partition,) in names_df.collect()]

    def folders(self, partitions: Collection[str]) -> dict[str, str]:
        """Map partitions to their locations, omitting any not registered in the catalog."""
        return {
            name: self._folder(name) for name in self.partitions() if name in partitions
        }

    def definition(self, location: str) -> str:
        """Build the CREATE TABLE statement. For a partitioned table, ``location`` stays empty."""
        partitioning = f"PARTITIONED BY ({', '.join(self.partition_by)})" * bool(
            self.partition_by
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {table_reference(self.name)} ({_ddl(self.columns)}) "
            f"USING parquet {partitioning} LOCATION {_quote_literal(location)}"
        )

    def relocation(
        self, locations: Mapping[str, str], existing: Collection[str]
    ) -> list[str]:
        """Build the DDL to point ``existing`` partitions at new locations and add the others."""
        alter = f"ALTER TABLE {table_reference(self.name)}"
        statements = []
        add_clauses = []
        for partition, location in locations.items():
            clause = _partition_clause(partition)
            if partition in existing:
                statements.append(
                    f"{alter} {clause} SET LOCATION {_quote_literal(location)}"
                )
            else:
                add_clauses.append(f"{clause} LOCATION {_quote_literal(location)}")
        return statements + [
            f"{alter} ADD IF NOT EXISTS {' '.join(add_clauses)}"
        ] * bool(add_clauses)

    def _folder(self, partition: str) -> str:
        name = self.database.qualified(self.name)
        describe_sql = f"DESCRIBE TABLE EXTENDED {name} {_partition_clause(partition)}"
        rows = self.database.spark.sql(describe_sql).collect()
        details = list(
            dropwhile(lambda row: not row.col_name.startswith("# Detailed"), rows)
        )
        metadata = {row.col_name: row.data_type for row in reversed(details)}
        if metadata.get("Provider", "parquet").lower() != "parquet":
            raise ValueError(f"{name} is not a Parquet table")
        if self.database.files.exists(join(metadata["Location"], "_spark_metadata")):
            raise ValueError(
                f"{name} belongs to a stream, whose readers would miss other files"
            )
        return metadata["Location"]


def append_table(df: DataFrame, database: Database, table: str) -> None:
    """Append rows to a table by column name, creating the table if it is missing."""
    if not database.has_table(table):
        database.table(table, df.schema)
    df.write.saveAsTable(database.qualified(table), format="parquet", mode="append")


def append_checked(df: DataFrame, database: Database, table: str) -> str:
    """Append rows only if their column names, types and order match the table's.

    No casts are applied, and :class:`SchemaMismatch` is raised before any row is written.
    Returns ``"created"`` if the table was missing, otherwise ``"appended"``.
    """
    outcome = "appended" if database.has_table(table) else "created"
    database.table(table, df.schema)
    df.write.insertInto(database.qualified(table))
    return outcome


def table_reference(table: str) -> str:
    """Return the table identifier to use in statements passed to :meth:`Database.alter`."""
    return f"{_DATABASE_PLACEHOLDER}.{_quote_identifier(table)}"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(columns: Columns) -> str:
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in columns
    )


def _partition_clause(partition: str) -> str:
    if not partition:
        return ""
    pairs = (segment.split("=", 1) for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, value in pairs)})"
