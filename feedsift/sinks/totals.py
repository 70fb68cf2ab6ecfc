"""Incremental aggregates whose update cost scales with the changes, not with the total size.

``<name>_changes`` receives each batch, reduced to one row per key. The view ``<name>`` merges it
with ``<name>_base``. Once the changes reach half the size of the base they are compacted into it,
which keeps amortized write amplification bounded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedsift.sinks.loads import Load
from feedsift.sinks.tables import WHOLE_TABLE, Database, Table, table_reference

COMPACTION_RATIO = 0.5
# Skip compaction until the changes reach this size, or this many files beyond what their size needs.
MIN_FOLD_BYTES = 32 << 20
MAX_SMALL_FILES = 256


def reduce_rows(reducer: str, rows: DataFrame) -> DataFrame:
    """Run the ``reducer`` SQL query with ``rows`` bound to its ``{rows}`` placeholder."""
    return rows.sparkSession.sql(reducer, rows=rows)


@dataclass(frozen=True)
class Totals:
    """Running totals stored as a base table and a changes table.

    ``reducer`` is a SQL query that aggregates ``{rows}`` to one row per key, keeping the same
    columns. The aggregation must be associative and commutative, like sum or max.
    """

    base: Table
    changes: Table
    reducer: str

    @classmethod
    def open(
        cls, database: Database, name: str, schema: StructType | str, reducer: str
    ) -> "Totals":
        """Open the view and its two backing tables, creating any that are missing."""
        base, changes = (
            database.table(f"{name}_{part}", schema) for part in ("base", "changes")
        )
        if not database.has_table(name):
            union_sql = f"(TABLE {table_reference(base.name)} UNION ALL TABLE {table_reference(changes.name)})"
            database.alter(
                f"CREATE VIEW {table_reference(name)} AS {reducer.format(rows=union_sql)}"
            )
        elif database.kind_of(name) != "VIEW":
            raise ValueError(
                f"{name} is a table, so it cannot be the view of some totals"
            )
        return cls(base, changes, reducer)

    @property
    def tables(self) -> list[Table]:
        return [self.base, self.changes]

    def parts(self) -> DataFrame:
        """Return the unmerged base and change rows, for looking up a few keys without a shuffle."""
        return self.base.read().unionByName(self.changes.read())

    def add(self, load: Load, rows: DataFrame) -> bool:
        """Stage rows to be merged into the totals. Returns whether the base is rewritten."""
        rows = rows.select(*self.base.schema.names)

        def merge_rows(*existing_dfs: DataFrame) -> DataFrame:
            union_df = rows
            for df in existing_dfs:
                union_df = df.unionByName(union_df)
            return reduce_rows(self.reducer, union_df).hint("rebalance")

        storage = self.base.database.files
        base_dir, changes_dir = (
            table.folders(WHOLE_TABLE)[""] for table in self.tables
        )
        pending_bytes = storage.size(changes_dir)
        is_fragmented = (
            len(storage.names(changes_dir))
            > MAX_SMALL_FILES + pending_bytes // MIN_FOLD_BYTES
        )
        if (
            is_fragmented or pending_bytes >= MIN_FOLD_BYTES
        ) and pending_bytes >= COMPACTION_RATIO * storage.size(base_dir):
            load.rewrite(self.base, WHOLE_TABLE, lambda _: merge_rows(self.parts()))
            load.rewrite(self.changes, WHOLE_TABLE, lambda df: df.limit(0))
            return True
        if is_fragmented:
            load.rewrite(self.changes, WHOLE_TABLE, merge_rows)
        else:
            load.append(self.changes, merge_rows())
        return False
