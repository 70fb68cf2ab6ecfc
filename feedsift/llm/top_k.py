"""Exact top-k inner product search using No Random Access (NRA; Fagin, Lotem and Naor, 2001)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.ranking import top_per_group

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_LONG = np.iinfo(np.int64)
# Number of queries that share a candidate set and have their bounds updated together.
_QUERIES_PER_GROUP = 64


def quantize(vectors: DataFrame, scale: int, *, vector: str = "embedding") -> DataFrame:
    """Quantize each component x to ``floor(scale * x)``.

    Drops rows whose vector is null or contains a null, NaN or infinite component.
    """
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(is_finite).withColumn(vector, quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have an integer ``key`` and a ``vector`` of integers. The score is the inner
    product, with ties broken by the smaller key. Candidates with the query's own key are excluded.

    Candidates are hash-partitioned into shards of about ``shard_rows`` rows and queries into blocks
    of about ``block_rows``. Each task searches one shard for one block, and the per-shard results
    are merged.

    Rows with a null key, vector or component are dropped, and other columns are ignored. Short
    vectors are zero-padded. Each duplicate candidate row gets its own rank, while queries with the
    same key share one ranking. Scores that overflow 64 bits are clamped. If there are fewer than
    ``k`` candidates, all are returned, so empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries, key, vector)
    candidates = _filter_valid_vectors(candidates, key, vector)
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    distinct_candidates = candidates.groupBy("id", "vector").agg(
        F.count("*").alias("copies")
    )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            list(_search_shard(query_block, shard, k)), _MATCH_SCHEMA
        )

    matches = (
        _partition_and_replicate(
            queries.distinct(), "block", num_blocks, "shard", num_shards
        )
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                distinct_candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_matches = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Two candidate lists per dimension, sorted descending by value and by negated value.

    A query uses the first list where its component is positive and the second where it is negative,
    so its score is monotonic in every list's value. The lists only support sequential access.
    """

    def __init__(self, vectors: np.ndarray):
        signed = np.vstack([vectors.T, -vectors.T])
        self._members = np.argsort(-signed, axis=1)
        self._values = np.take_along_axis(signed, self._members, axis=1)
        self._seen = np.zeros(signed.T.shape, bool)
        # Lower bound on each candidate's value in each list; exact once the entry has been read.
        self.least = np.tile(self._values[:, -1], (len(vectors), 1))
        self.length = len(vectors)
        self.depth = 0

    def read_on(self) -> None:
        """Read each list's next batch. Batches are smaller at the ends, where bounds move most."""
        remaining = self.length - self.depth
        step = min(
            3 * self.depth or math.ceil(self.length / 8), math.ceil(0.75 * remaining)
        )
        batch = slice(self.depth, self.depth + step)
        entries = self._members[:, batch], np.arange(len(self._members))[:, None]
        self._seen[entries] = True
        self.least[entries] = self._values[:, batch]
        self.depth += step

    def greatest(self) -> np.ndarray:
        """Return each candidate's upper bounds, using the last value read for unseen entries."""
        return np.where(self._seen, self.least, self._values[:, self.depth - 1])


def find_top_k_indices(lists: SortedLists, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's top ``k`` candidates, breaking ties by smaller index.

    The lists are read until, for every query, no candidate outside the top k has an upper bound
    that reaches the k-th highest lower bound. Candidates below that threshold can never enter the
    top k, so they are pruned.
    """
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    top_indices = np.empty((len(queries), k), np.int64)
    groups = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERIES_PER_GROUP)
    )
    searches = [(group, np.arange(lists.length)) for group in groups]
    while searches:
        lists.read_on()
        max_values, pending = lists.greatest(), []
        for group, candidates in searches:
            lower = weights[group] @ lists.least[candidates].T
            upper = weights[group] @ max_values[candidates].T
            threshold = np.partition(lower, -k, axis=1)[:, [-k]]
            qualifies = upper >= threshold
            done = (np.count_nonzero(qualifies, axis=1) == k) | (
                lists.depth == lists.length
            )
            top_indices[group[done]] = candidates[
                _select_top_candidates(lower[done], threshold[done], k)
            ]
            if not done.all():
                pending.append((group[~done], candidates[qualifies[~done].any(axis=0)]))
        searches = pending
    return top_indices


def _select_top_candidates(
    lower_bounds: np.ndarray, threshold: np.ndarray, k: int
) -> np.ndarray:
    above = lower_bounds > threshold
    tied = lower_bounds == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | tied & (tied.cumsum(axis=1) <= remaining_slots))[
        1
    ].reshape(-1, k)


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not query_block.num_rows or not shard.num_rows:
        return
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    copies = np.minimum(shard["copies"].to_numpy(), k)
    query_ids = query_block["id"].to_numpy()
    queries, vectors = _to_exact_matrices(query_block["vector"], shard["vector"])
    max_self_matches = (
        ids.searchsorted(query_ids, "right") - ids.searchsorted(query_ids)
    ).max()
    top_indices = find_top_k_indices(
        SortedLists(vectors), queries, min(k + max_self_matches, len(ids))
    )
    # The top-k set is final, but its scores may only be known as bounds, so compute them exactly.
    scores = np.column_stack(
        [(queries * vectors[column]).sum(axis=1) for column in top_indices.T]
    )
    if scores.dtype == object:
        scores = scores.clip(_LONG.min, _LONG.max)
    repeat_counts = (
        copies[top_indices] * (ids[top_indices] != query_ids[:, None])
    ).ravel()
    columns = (
        np.broadcast_to(query_ids[:, None], top_indices.shape),
        ids[top_indices],
        scores.astype(np.int64),
    )
    yield pa.record_batch(
        [np.repeat(column, repeat_counts) for column in columns], schema=_MATCH_SCHEMA
    )


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors to one width, using the fastest dtype that keeps inner products exact."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices, score_bound = [], width
    for vectors, length in zip(arrays, lengths):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
        matrices.append(matrix)
        score_bound *= max(1, int(matrix.max()), -int(matrix.min()))
    dtype = (
        np.float32
        if score_bound < 1 << 24
        else np.float64 if score_bound < 1 << 53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return typed_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it to every partition of the other side."""
    partition_id = F.pmod(F.hash("id", "vector"), F.lit(num_partitions))
    return df.withColumn(partition_col, partition_id).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
