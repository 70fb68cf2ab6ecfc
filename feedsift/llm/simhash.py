"""Find near-duplicate documents by SimHash (Charikar, 2002) and covering LSH (Pagh, 2016)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.batches import (
    slice_by_size,
    offsets_to_parent_indices,
    to_byte_buffer,
    split_words,
    make_text_udf,
)
from feedsift.llm.components import STAR_SCHEMA, UnionFind, merge_stars
from feedsift.llm.rows import row_key, apply_row_decisions
from feedsift.operators.joins import lookup
from feedsift.scratch import discard, materialize
from feedsift.session import get_shuffle_partitions

BITS = 64
_SEED = 42
_SHINGLES_PER_STEP = 1 << 18
_NODES_PER_STEP = 1 << 18
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints match if their Hamming distance is at most ``max_distance``.

    ``tile_rows`` limits the work per comparison step and does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_rows: int = 1024

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the 64-bit SimHash: a bitwise strict majority of the shingles' XXH64 hashes.

        ASCII letters are lowercased, and a shingle is consecutive words joined by spaces. Duplicate
        shingles each count. A text with fewer than ``shingle_words`` words forms a single shingle,
        and a text that is null or has no words gets fingerprint 0.
        """
        return make_text_udf(
            lambda: partial(_compute_fingerprints, self.shingle_words), "long"
        )(text)


def near_duplicate_groups(
    docs_df: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (the minimum key in its group).

    Groups are the connected components of matching fingerprints, with no false negatives.
    Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.

    Texts without words share fingerprint 0 and therefore a component. Rows with null keys are
    matched normally; a component with only null keys has a null id. Duplicate rows are each
    returned, other columns are ignored, and empty input gives empty output.
    """
    members_df = _with_group_ids(
        docs_df.select(key, simhash.fingerprint(text)), simhash
    )
    min_key = F.min("member").alias("least")
    group_size = F.count("*").alias("size")
    groups_df = members_df.groupBy("group").agg(min_key, group_size)
    return lookup(
        members_df, groups_df.filter("size > 1").drop("size"), "group", "left"
    ).select(
        F.col("member").alias(key),
        F.col("node").alias("fingerprint"),
        F.coalesce("least", "member").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the :func:`near_duplicate_groups`.

    The row with the minimum key is kept. Null keys sort last, and ties are broken by row hash.
    """
    members_df = _with_group_ids(
        docs_df.select(row_key(docs_df, key), simhash.fingerprint(text)), simhash
    )
    counts_df = members_df.groupBy("group", "member").agg(F.count("*").alias("present"))
    sort_key = F.struct(
        F.col("member.id").isNull(), F.col("member").alias("row"), "present"
    )
    canonical_df = (
        counts_df.groupBy("group")
        .agg(F.min(sort_key).alias("kept"))
        .select("kept.row", "kept.present")
    )
    return apply_row_decisions(
        docs_df, key, canonical_df.withColumn("copies", F.lit(1))
    )


def covering_masks(radius: int) -> list[int]:
    """Return bit masks such that any ``radius`` bits are all cleared by at least one mask.

    Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each non-zero vector v
    defines a mask that keeps the positions whose vector has an odd dot product with v. Any
    ``radius`` vectors span a proper subspace, so some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(
            ((vectors[bit % len(vectors)] & v).bit_count() & 1) << bit
            for bit in range(BITS)
        )
        for v in vectors
    ]


def link_fingerprints(nodes_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign a ``group`` to each distinct fingerprint in ``node`` that has a near duplicate."""
    masks = (
        np.array(covering_masks(simhash.max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(F.lit(mask))) for mask in masks
    ]
    bucketed_df = nodes_df.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    skewed_df = (
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > simhash.tile_rows)
    )
    skewed_df = materialize(
        skewed_df.select(
            "bucket", F.ceil(F.col("count") / simhash.tile_rows).alias("tiles")
        )
    )
    # Split skewed buckets into tiles, and compare each pair of tiles in its own cell.
    n_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("node"), n_tiles)
    other_tile = F.col("other")
    cells_df = (
        lookup(bucketed_df, skewed_df, "bucket", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .filter((tile != other_tile) | (n_tiles == 1))
        .select(
            F.xxhash64(
                "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
            ),
            "node",
        )
        .toDF("cell", "node")
        # Nearly all cells have one member, so map-side aggregation would not reduce the shuffle.
        .repartition("cell")
        .groupBy("cell")
        .agg(F.collect_list("node").alias("nodes"))
        .select("nodes")
        .filter(F.size("nodes") > 1)
    )
    groups_df = merge_stars(
        cells_df.mapInArrow(partial(_link_cells, simhash.max_distance), STAR_SCHEMA)
    )
    discard(skewed_df)
    return groups_df


def _with_group_ids(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Rename the two input columns to ``member`` and ``node``, and add each node's ``group``."""
    members_df = materialize(fingerprints_df.toDF("member", "node"))
    # The search explodes each row into many, so spread its input over all shuffle partitions.
    n_partitions = get_shuffle_partitions(members_df.sparkSession)
    groups_df = link_fingerprints(
        members_df.select("node").distinct().repartition(n_partitions), simhash
    )
    joined_df = lookup(members_df, groups_df, "node", "left")
    joined_df = materialize(joined_df.withColumn("group", F.coalesce("group", "node")))
    discard(members_df, groups_df)
    return joined_df


def _link_cells(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each cell, emitting spanning stars instead of all pairs."""
    for batch in batches:
        for chunk in slice_by_size(batch["nodes"].value_lengths(), _NODES_PER_STEP):
            cells = batch["nodes"][chunk]
            nodes = cells.flatten().to_numpy()
            sizes = cells.value_lengths().to_numpy()
            bits = nodes.view(np.uint64)
            cell_ends = np.repeat(np.cumsum(sizes), sizes)
            union_find = UnionFind(nodes)
            left = np.arange(len(nodes))
            for offset in range(1, sizes.max()):
                left = left[left + offset < cell_ends[left]]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius
                ]
                union_find.link(matches, matches + offset)
            yield union_find.stars()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = to_byte_buffer(words)
    data, row_indices, shingle_starts = (
        data.tobytes(),
        offsets_to_parent_indices(word_offsets),
        np.arange(len(words)),
    )
    row_ends = word_offsets[row_indices + 1]
    shingle_starts = shingle_starts[
        (shingle_starts + shingle_words <= row_ends)
        | (shingle_starts == word_offsets[row_indices])
    ]
    bit_counts = np.zeros((len(texts), BITS))
    for chunk in np.split(
        shingle_starts,
        range(_SHINGLES_PER_STEP, len(shingle_starts), _SHINGLES_PER_STEP),
    ):
        starts = byte_offsets[chunk]
        ends = byte_offsets[np.minimum(chunk + shingle_words, row_ends[chunk])] - 1
        shingles = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(chunk)
        )
        # Building a histogram of byte values first is 8x less work than counting every bit.
        bin_offsets = 256 * row_indices[chunk]
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts = np.bincount(
                bin_offsets + values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            bit_counts[:, 8 * byte_index : 8 * byte_index + 8] += counts @ _BITS_OF_BYTE
    majority = (
        2 * bit_counts
        > np.bincount(row_indices[shingle_starts], minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
