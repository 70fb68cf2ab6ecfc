"""Mix sources to target weights by balanced sampling of whole documents."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.llm import cube
from feedsift.llm.expressions import word_count
from feedsift.llm.rows import repeat_rows, row_key, apply_row_decisions
from feedsift.operators.joins import lookup
from feedsift.scratch import discard, materialize, materialize_and_measure

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of ``volume`` times the corpus size across sources by weight.

    Each source is capped at ``max_epochs`` epochs. The excess is redistributed to the others.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weight sources by name. Unlisted sources are excluded from the mix."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        entries = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            entries, "name string, weight double"
        )
        joined_df = sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined_df.drop("name").fillna(0.0, "weight")

    return add_weights


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Assign ``pattern`` weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        # There may be as many sources as hosts, so rank per range partition, not in a single task.
        order = F.col("source").asc_nulls_last()
        partitioned_df = materialize(
            sources_df.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            )
        )
        partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
        offsets_df = (
            partitioned_df.groupBy("range")
            .count()
            .select("range", partition_offset.alias("before"))
        )
        local_rank = F.row_number().over(Window.partitionBy("range").orderBy(order))
        global_index = F.col("before") + local_rank - 1
        weight = F.array(*(F.lit(float(value)) for value in pattern))[
            global_index % len(pattern)
        ]
        return partitioned_df.join(offsets_df, "range").select(
            *sources_df.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Returns each row's key, ``size``, ``source_size``, source ``target``, sampled size (``taken``),
    ``source``, ``copies`` and :func:`rows.row_key` as ``row``. ``size`` defaults to the word count
    of ``text``; pass a token count if one is available.

    Every document gets the integer part of its source's sampling rate, and the cube method selects
    those that get one extra copy. Each source ends up within half its largest document of its
    target, and less than two documents from its expected count. The flight phase runs on blocks of
    about ``block_rows`` documents; undecided documents are merged into progressively fewer blocks
    until one per source remains for the landing phase. This avoids processing a large source in a
    single task, and the result does not depend on row order.

    A null text or size counts as 0, and a null source is treated as a regular source. Sources with
    zero total size get no copies. Null keys are preserved, and duplicate rows count as separate
    documents. Other columns are only used to distinguish rows, and empty input yields no rows.
    """
    if block_rows < 2 * cube.CONSTRAINTS:
        raise ValueError(f"a block needs at least {2 * cube.CONSTRAINTS} rows")
    size = word_count("text") if size is None else F.zeroifnull(size).cast("long")
    doc_sizes_df = docs.select(
        row_key(docs, key).alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col(source).alias("name")).alias("stratum"),
        size.alias("size"),
    )
    units_df = materialize(
        doc_sizes_df.groupBy(doc_sizes_df.columns).agg(F.count("*").alias("present"))
    )
    sources_df = units_df.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("present")).alias("source_size"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
    )
    sources_df, max_blocks = materialize_and_measure(
        config.weighting(sources_df.withColumn("source", F.col("stratum.name"))),
        F.max("blocks"),
    )
    # Exact duplicates form one sampling unit, which receives their combined expected copies.
    expected_copies = F.col("rate") * F.col("present")
    allocations_df = lookup(
        units_df, _with_targets(sources_df, config), "stratum"
    ).withColumns(
        {
            "certain": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
            "block": F.pmod(F.xxhash64("row"), "blocks"),
        }
    )
    sampled_df = _sample_units(
        allocations_df, max_blocks or 1, block_rows // cube.CONSTRAINTS, config.seed
    )
    discard(units_df, sources_df)
    return _distribute_copies(sampled_df).select(
        F.col("row.id").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
        "row",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, *, key: str = "doc_id", **options
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies."""
    decisions_df = (
        plan_mix(docs, config, key=key, **options)
        .groupBy("row")
        .agg(F.count("*").alias("present"), F.sum("copies").alias("copies"))
    )
    return apply_row_decisions(docs, key, decisions_df)


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` and ``rate``, allocating the budget by water-filling."""
    max_size = F.col("source_size") * float(config.max_epochs)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * scale >= max_size
        num_capped, total_size, capped_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        scale = (config.volume * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(F.col("weight") * scale, max_size)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources_df.withColumns({"target": target, "rate": rate}).drop("weight")


def _sample_units(
    units_df: DataFrame, num_blocks: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each unit's inclusion probability (``chance``) to 0 or 1 with the cube method."""

    def sample_block(block: pa.Table) -> pa.Table:
        sort_keys = [("size", "descending"), ("row.digest", "ascending")]
        block = block.take(pc.sort_indices(block.flatten(), sort_keys))
        first_row = block.slice(0, 1).to_pylist()[0]
        sizes = block["size"].to_pylist()
        rng = Random(f"{seed} {first_row['row']['digest']} {first_row['blocks']}")
        probs = cube.run_flight_phase(block["chance"].to_pylist(), sizes, rng)
        if first_row["blocks"] == 1:
            probs = cube.run_landing_phase(probs, sizes)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    schema = units_df.schema.toNullable()
    is_undecided = ~F.col("chance").isin(0.0, 1.0)
    result_df = None
    while True:
        sampled_df = materialize(
            units_df.groupBy("source", "block").applyInArrow(sample_block, schema)
        )
        decided_df = sampled_df.filter(~is_undecided)
        result_df = (
            decided_df if result_df is None else result_df.unionByName(decided_df)
        )
        if num_blocks == 1:
            return result_df
        num_blocks = math.ceil(num_blocks / fan_in)
        units_df = sampled_df.filter(is_undecided).withColumns(
            {
                "block": F.floor(F.col("block") / fan_in),
                "blocks": F.ceil(F.col("blocks") / fan_in),
            }
        )


def _distribute_copies(units_df: DataFrame) -> DataFrame:
    """Distribute each sampling unit's copies evenly across the duplicate rows it represents."""
    total_copies = F.col("certain") + F.col("chance").cast("long")
    num_rows = F.col("present")
    base_copies = F.floor(total_copies / num_rows)
    remainder = total_copies % num_rows
    allocations = F.array(
        F.struct((base_copies + 1).alias("copies"), remainder.alias("rows")),
        F.struct(base_copies.alias("copies"), (num_rows - remainder).alias("rows")),
    )
    return repeat_rows(units_df.select("*", F.inline(allocations)), "rows")
