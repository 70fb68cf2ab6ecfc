"""Working storage that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedsift.files import Files, join
from feedsift.session import SKEW_JOIN_SETTINGS, session_settings

# Maps each DataFrame materialized by this process to its directory.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames materialized in the innermost temporary_results block, if any.
_temporary_results: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_results", default=None
)

# Clean up shuffle files once a result is written, without waiting for garbage collection.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedsift-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return join(shared_folder(spark), f"feedsift-{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in scratch storage and read it back, truncating its lineage.

    Unlike ``checkpoint()``, this gives the optimizer accurate size statistics. Size estimates
    multiply with every join, so they quickly become useless in a loop. A DataFrame that is already
    materialized is returned unchanged.
    """
    if rows in _materialized_folders:
        return rows
    path = new_folder(rows.sparkSession, "rows")
    with session_settings(rows.sparkSession, SKEW_JOIN_SETTINGS | _FREE_SHUFFLE_FILES):
        rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    if (temp_results := _temporary_results.get()) is not None:
        temp_results.append(materialized_df)
    return materialized_df


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def stored_bytes(df: DataFrame) -> int:
    """Return the total file size, in bytes, of a :func:`materialize` result."""
    path = _materialized_folders[df]
    return Files(df.sparkSession, path).size(path)


def read_together(results: Sequence[DataFrame]) -> DataFrame:
    """Read the union of :func:`materialize` results in a single scan."""
    reader = results[0].sparkSession.read.schema(results[0].schema)
    return reader.parquet(*(_materialized_folders[df] for df in results))


def discard(*results: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. Other DataFrames are ignored."""
    for df in results:
        path = _materialized_folders.pop(df, None)
        if path is not None:
            Files(df.sparkSession, path).remove_own(path)


@contextmanager
def temporary_results() -> Iterator[None]:
    """Discard everything materialized in the block on exit, even if the block raises."""
    results: list[DataFrame] = []
    token = _temporary_results.set(results)
    try:
        yield
    finally:
        _temporary_results.reset(token)
        discard(*results)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and discard its intermediate results."""
    with temporary_results():
        materialized_df = materialize(build())
        _temporary_results.get()[:] = [
            df for df in _temporary_results.get() if df is not materialized_df
        ]
    if (temp_results := _temporary_results.get()) is not None:
        temp_results.append(materialized_df)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
