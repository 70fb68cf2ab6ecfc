"""Match texts against a table of literal phrases."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

# Rule tables up to this size are broadcast to every task. Larger ones are partitioned into chunks.
BROADCAST_LIMIT_BYTES = 4 << 20

# Target sizes of each rule chunk and text block when the rule table is too large to broadcast.
CHUNK_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20


def active_rules(rules: DataFrame) -> DataFrame:
    """Return the enabled rules that have a non-empty phrase."""
    return rules.where(F.col("enabled") & (F.col("phrase") != ""))


def with_matching_rules(
    df: DataFrame,
    rules: DataFrame,
    rule_cols: Sequence[str],
    text_col: str = "tweet_txt",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add a ``rules`` array with the ``rule_cols`` of each rule whose ``phrase`` is in the text.

    Phrases are literal and case-sensitive; they may overlap, and null or empty ones match nothing.
    The array is unordered. It is empty, never null, when no rule matches.
    """
    phrases = rules.where(F.col("phrase") != "").select(
        "phrase", F.struct(*rule_cols).alias("rule")
    )
    rule_bytes = F.octet_length("phrase") + F.octet_length(F.to_json("rule"))
    total_bytes = phrases.agg(F.sum(rule_bytes)).first()[0]
    empty_rules = F.array().cast(ArrayType(phrases.schema["rule"].dataType))
    if total_bytes is None:
        return df.withColumn("rules", empty_rules)
    if total_bytes <= broadcast_limit:
        return df.withColumn("rules", _scan_for_phrases(phrases, text_col))
    texts = df.select(F.col(text_col).alias("text")).where(F.col("text") != "")
    hits = _scan_in_chunks(texts, phrases, math.ceil(total_bytes / CHUNK_BYTES)).toDF(
        text_col, "rules"
    )
    # Rebalance the hits so adaptive query execution can split partitions skewed by a frequent text.
    joined_df = df.join(hits.hint("rebalance"), text_col, "left")
    return joined_df.select(
        *df.columns, F.coalesce("rules", empty_rules).alias("rules")
    )


def _scan_for_phrases(phrases: DataFrame, text_col: str) -> Column:
    phrase_table = phrases.distinct().toArrow()

    @F.arrow_udf(ArrayType(phrases.schema["rule"].dataType))
    def matching_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_build_matcher(phrase_table), batches)

    return matching_rules(text_col)


def _scan_in_chunks(texts: DataFrame, phrases: DataFrame, num_chunks: int) -> DataFrame:
    """Return each distinct matching ``text`` with its ``rules``.

    Every text block is cogrouped with every phrase chunk, so no task has to load either full input.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(text_bytes / BLOCK_BYTES)
    rule_type = phrases.schema["rule"].dataType
    schema = StructType().add("text", "string").add("rules", ArrayType(rule_type))
    arrow_schema = to_arrow_schema(schema)

    def scan(block: pa.Table, chunk: pa.Table) -> pa.Table:
        if not block.num_rows or not chunk.num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            [block["text"], _build_matcher(chunk)(block["text"])], schema=arrow_schema
        )

    def replicate_and_group(
        df: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        num_buckets = {"block": num_blocks, "chunk": num_chunks}
        return (
            df.distinct()
            .withColumn(
                hash_col, F.pmod(F.hash(*df.columns), F.lit(num_buckets[hash_col]))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(num_buckets[replica_col] - 1))),
            )
            .groupBy(*num_buckets)
        )

    return (
        replicate_and_group(texts, "block", "chunk")
        .cogroup(replicate_and_group(phrases, "chunk", "block"))
        .applyInArrow(scan, schema)
        .where(F.size("rules") > 0)
        .groupBy("text")
        .agg(F.flatten(F.collect_list("rules")).alias("rules"))
    )


def _build_matcher(phrases: pa.Table) -> Callable[[pa.Array], pa.Array]:
    """Build an Aho-Corasick matcher that finds all phrases in a single pass over each text."""
    rules = phrases["rule"].combine_chunks()
    indices_by_phrase = defaultdict(list)
    for index, phrase in enumerate(phrases["phrase"].to_pylist()):
        indices_by_phrase[phrase].append(index)
    automaton = ahocorasick.Automaton()
    for phrase, rule_indices in indices_by_phrase.items():
        automaton.add_word(phrase, rule_indices)
    automaton.make_automaton()

    def match(texts: pa.Array) -> pa.Array:
        matched_indices = []
        offsets = [0]
        for text in texts.to_pylist():
            matched_indices.extend(
                {hit for _, hits in automaton.iter(text or "") for hit in hits}
            )
            offsets.append(len(matched_indices))
        return pa.ListArray.from_arrays(
            offsets, rules.take(pa.array(matched_indices, pa.int32()))
        )

    return match
