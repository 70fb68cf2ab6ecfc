"""Track which files have been loaded into which tables so each is loaded exactly once."""

import logging
from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.sinks.tables import Database, Table

logger = logging.getLogger(__name__)


class InputFileChanged(ValueError):
    """Raised when a previously loaded file has a different size or modification time."""


def manifest_table(database: Database) -> Table:
    """Open the manifest of loaded files, creating the table if it does not exist."""
    schema = "tables string, path string, size bigint, modified_ms bigint"
    return database.table("loaded_files", schema)


def find_new_files(
    df: DataFrame, manifest: Table, table_names: Collection[str]
) -> pa.Table:
    """Return manifest entries for the input files of ``df`` not yet loaded into this set of tables.

    Raises :class:`InputFileChanged` if a file has changed since it was loaded: skipping it could
    lose rows, and reloading it could duplicate them.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        raise ValueError(
            "the input has no files to identify it by; give a load id"
        ) from None
    input_files_df = df.select(
        F.lit(",".join(sorted(table_names))),
        file_metadata["file_path"],
        file_metadata["file_size"],
        F.unix_millis(file_metadata["file_modification_time"]),
    ).toDF(*manifest.schema.names)
    fingerprint = F.struct("size", "modified_ms")
    loaded_files_df = manifest.read().select(
        "tables", "path", fingerprint.alias("loaded")
    )
    joined_df = input_files_df.distinct().join(
        loaded_files_df, ["tables", "path"], "left"
    )
    # Safe to collect: one row per input file, and Spark has already listed them all on the driver.
    files = joined_df.select(
        *input_files_df.columns, (F.col("loaded") != fingerprint).alias("changed")
    ).toArrow()
    if changed_files := files.filter(files["changed"]):
        raise InputFileChanged(
            f"{len(changed_files)} loaded file(s) have changed since, such as {changed_files['path'][0]}; "
            "to load one as new rows, rename it or give a load id"
        )
    new_files = files.filter(pc.is_null(files["changed"])).drop_columns("changed")
    logger.info(
        "loading %d new files, skipping %d loaded before",
        len(new_files),
        len(files) - len(new_files),
    )
    return new_files
