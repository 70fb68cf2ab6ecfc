"""Write-ahead log for committing and publishing loads.

A load is committed by writing one small file that lists the staged directories to move and the
catalog statements to run. Publishing does both to make the load visible. It is safe to retry from
any point, so any writer that finds a committed but unpublished load can complete it.
"""

import hashlib
import json
import zlib
from collections.abc import Callable, Collection, Sequence
from typing import TYPE_CHECKING

from feedsift.files import join

if TYPE_CHECKING:
    from feedsift.sinks.tables import Database

LOADS_FOLDER = "_loads"


class Journal:
    """Commit log for one database. Entries are keyed by load ID and target tables."""

    def __init__(self, database: "Database"):
        self._database = database
        self._files = database.files
        self._pending = join(database.location, LOADS_FOLDER, "pending")
        self._published = join(database.location, LOADS_FOLDER, "published")

    def has(self, load_id: str, table_names: Collection[str]) -> bool:
        """Return whether the load has been published."""
        return self._files.exists(
            join(self._published, _entry_filename(load_id, table_names))
        )

    def apply(
        self,
        load_id: str,
        table_names: Collection[str],
        moves: Sequence[tuple[str, str]],
        statements: Sequence[str],
    ) -> None:
        """Commit and publish a load. Each move is a (staging directory, table directory) pair."""
        filename = _entry_filename(load_id, table_names)
        record = {
            "id": load_id,
            "tables": sorted(table_names),
            "moves": moves,
            "statements": statements,
        }
        self._files.write_text(join(self._pending, filename), json.dumps(record))
        self._publish(filename, record)

    def finish_interrupted(self, table_filter: Callable[[str], bool]) -> None:
        """Publish committed but unfinished loads involving a table matched by ``table_filter``."""
        for filename in self._files.names(self._pending):
            record = json.loads(self._files.read_text(join(self._pending, filename)))
            if any(map(table_filter, record["tables"])):
                self._publish(filename, record)

    def forget(self, load_id: str, table_names: Collection[str]) -> None:
        """Delete the commit record of a load that this run applied and that cannot be retried."""
        self._files.remove_own(
            join(self._published, _entry_filename(load_id, table_names))
        )

    def _publish(self, filename: str, record: dict) -> None:
        for staging_dir, target_dir in record["moves"]:
            self._move_files(staging_dir, target_dir)
        self._database.alter(*record["statements"])
        for table_name in record["tables"]:
            self._database.spark.catalog.refreshTable(
                self._database.qualified(table_name)
            )
        self._files.make_folder(self._published)
        self._files.move(join(self._pending, filename), join(self._published, filename))

    def _move_files(self, staging_dir: str, target_dir: str) -> None:
        if self._files.exists(staging_dir) and not self._files.exists(target_dir):
            self._files.make_folder(target_dir.rpartition("/")[0])
            self._files.move(staging_dir, target_dir)
            return
        # Add a prefix to avoid collisions: Spark reuses file names across one write's directories.
        prefix = f"{zlib.crc32(staging_dir.encode()):08x}"
        for filename in self._files.names(staging_dir):
            self._files.move(
                join(staging_dir, filename), join(target_dir, f"{prefix}-{filename}")
            )


def _entry_filename(load_id: str, table_names: Collection[str]) -> str:
    entry_key = json.dumps([load_id, sorted(table_names)])
    return f"{hashlib.sha256(entry_key.encode()).hexdigest()}.json"
