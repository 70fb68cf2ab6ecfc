"""Pre-aggregate event times before passing them to a stateful function.

Some rules depend on exact timestamps and on their own earlier results, so they need custom state,
but not individual rows. Each task aggregates its rows into one timestamp histogram per key, so a
hot key is shuffled as a few arrays whose merged length is bounded by the batch's time range.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of rows a task buffers before aggregating them (about 30 MB).
ROWS_PER_PACK = 1_000_000


class Histogram(NamedTuple):
    """Distinct timestamps in ascending order, with the row count for each."""

    instants: np.ndarray = np.empty(0, dtype=np.int64)
    counts: np.ndarray = np.empty(0, dtype=np.int64)


def pack_instants(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pre-aggregate the bigint ``instant`` by ``key`` into ``instants`` and ``counts`` arrays."""
    key = list(key)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            by_instant = table.group_by([*key, "instant"], use_threads=False)
            by_key = by_instant.aggregate([([], "count_all")]).group_by(
                key, use_threads=False
            )
            histograms = by_key.aggregate([("instant", "list"), ("count_all", "list")])
            histograms = histograms.select([*key, "instant_list", "count_all_list"])
            yield from histograms.rename_columns(
                [*key, "instants", "counts"]
            ).to_batches()

    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in rows.select(*key).dtypes
    )
    schema = f"{key_schema}, instants array<bigint>, counts array<bigint>"
    return rows.select(*key, "instant").mapInArrow(aggregate_partition, schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_PACK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def merge_instants(
    chunks: Iterable[pd.DataFrame], key: Sequence[str]
) -> dict[tuple, Histogram]:
    """Merge partial histograms, one chunk at a time, into a single histogram per key."""
    histograms = {}
    for chunk in chunks:
        partials_by_key = defaultdict(list)
        for *values, instants, counts in zip(
            *(chunk[name] for name in (*key, *Histogram._fields))
        ):
            partials_by_key[tuple(values)].append((instants, counts))
        for values, partials in partials_by_key.items():
            accumulated = histograms.get(values, Histogram())
            instants, counts = map(np.concatenate, zip(accumulated, *partials))
            if len(instants) > 1:
                instants, bin_indices = np.unique(instants, return_inverse=True)
                counts = np.bincount(bin_indices, counts).astype(np.int64)
            histograms[values] = Histogram(instants, counts)
    return histograms
