"""Extract the main text of web pages by removing template content shared within each host."""

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsift.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_words,
    make_text_udf,
)
from feedsift.llm.expressions import host, null_to_empty
from feedsift.llm.host_runs import (
    MINIMIZER_PACKET_SCHEMA,
    NGRAM_PACKET_SCHEMA,
    SHARD_KEY,
    build_minimizer_packets,
    count_pages_sharing_ngrams,
    build_ngram_packets,
    shared_marks,
    sum_parcels,
)
from feedsift.llm.html_blocks import Page, parse_page
from feedsift.llm.rows import repeat_rows
from feedsift.llm.suffix_array import max_doc_frequency_per_token
from feedsift.operators.joins import broadcast_if_small
from feedsift.scratch import discard, materialize_and_measure
from feedsift.session import get_shuffle_partitions

# Per-row overhead counted towards the shard size, even for an empty page.
_BYTES_PER_ROW = 256
_HTML_BYTES_PER_TASK = 8 << 20
# ``template`` is a bitmask with one bit per block in the shard.
_SHARD_RESULT_SCHEMA = (
    "host string, sole_article long, shard long, "
    "template binary, common_words long, article_words long"
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a repeated n-gram as host template rather than article content.

    Outside a page's content region, an n-gram only needs to occur on two distinct pages.
    """

    run_tokens: int = 8
    # In the content region, the fraction of the host's distinct pages that must contain the n-gram.
    min_share: float = 0.4
    # The equivalent threshold inside an element that the page marks up as its article.
    min_share_in_article: float = 0.9
    min_pages_in_article: int = 5
    # The fraction of a block's words that template n-grams must cover for it to be removed.
    min_coverage: float = 0.6


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    shard_bytes: int = 1 << 20,
    min_shard_pages: int = 32,
) -> DataFrame:
    """Return each page's key, URL, main ``text`` and ``n_template_chars`` removed.

    A host's pages are concatenated into one token stream of tags and words. A suffix array finds
    long n-grams that recur on distinct pages; the blocks they cover are removed and unique content
    is kept. Non-repeating boilerplate, such as reader comments or the menu of a single-page host,
    is removed based on markup. Character references are decoded, whitespace within each block is
    collapsed, and blocks are joined with newlines.

    To avoid skew, large hosts are split into shards of about ``shard_bytes`` of HTML or
    ``min_shard_pages`` pages, whichever is larger. Candidate n-gram counts are then summed across
    shards by 64-bit hash, so the output does not depend on the sharding. ``pages`` is scanned
    twice: eagerly to size the shards, and again when the result is evaluated. Page text is shuffled
    once, in parsed and compressed form, and is not otherwise materialized.

    Null or empty pages yield empty text. Pages without a host are cleaned using markup only.
    Duplicate pages count once in template detection, so they keep their text, and every row is
    returned. Null keys are preserved, other columns are ignored, and empty input yields no rows.
    """
    html_df = pages.select(key, url, html).toDF("key", "url", "html")
    html_df = html_df.withColumn("host", null_to_empty(host("url")))
    sharded_df, total_bytes = _assign_shards(html_df, shard_bytes, min_shard_pages)
    num_partitions = max(
        get_shuffle_partitions(html_df.sparkSession),
        total_bytes // _HTML_BYTES_PER_TASK,
    )
    # All steps reuse this exchange, provided they run in one query and read all its rows and
    # columns. An intermediate filter or materialization would shuffle the pages again.
    shards = _repartition_and_group(sharded_df, num_partitions, *SHARD_KEY)
    templates = _repartition_and_group(
        _detect_host_templates(shards, num_partitions, rules),
        num_partitions,
        *SHARD_KEY,
    )
    schema = StructType(sharded_df.select("key", "url", "copies").schema.fields)
    schema.add("text", "string").add("n_template_chars", "long")
    extracted_df = shards.cogroup(templates).applyInArrow(
        _remove_template_blocks, schema
    )
    return repeat_rows(extracted_df, "copies").toDF(
        key, url, "text", "n_template_chars"
    )


def _repartition_and_group(
    members: DataFrame, num_partitions: int, *columns: str
) -> GroupedData:
    return members.repartition(num_partitions, *columns).groupBy(*columns)


def _detect_host_templates(
    shards: GroupedData, num_partitions: int, rules: TemplateRules
) -> DataFrame:
    """Return one row per shard with its ``template`` mask and its host's ``near_copies`` flag."""

    def emit_minimizers(members: pa.Table) -> pa.Table:
        if not _is_multi_shard_host(members):
            return pa.table({})
        shard = _Shard(members)
        return build_minimizer_packets(
            members, shard.tokens, shard.owners, rules.run_tokens
        )

    def count_ngrams(members: pa.Table, shared_minimizers: pa.Table) -> pa.Table:
        if not _is_multi_shard_host(members):
            return pa.table({})
        shard = _Shard(members)
        return build_ngram_packets(
            members,
            shared_minimizers,
            shard.tokens,
            shard.owners,
            rules.run_tokens,
            shard.articles,
        )

    def detect_templates(members: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        return _detect_shard_templates(_Shard(members), ngram_counts, rules)

    def aggregate_across_shards(
        packets_df: DataFrame, agg_fn: Callable[[pa.Table], pa.Table]
    ) -> GroupedData:
        aggregated_df = _repartition_and_group(
            packets_df, num_partitions, "host", "bucket"
        ).applyInArrow(agg_fn, packets_df.schema)
        return _repartition_and_group(aggregated_df, num_partitions, *SHARD_KEY)

    minimizers_df = shards.applyInArrow(emit_minimizers, MINIMIZER_PACKET_SCHEMA)
    ngrams_df = shards.cogroup(
        aggregate_across_shards(minimizers_df, shared_marks)
    ).applyInArrow(count_ngrams, NGRAM_PACKET_SCHEMA)
    templates_df = shards.cogroup(
        aggregate_across_shards(ngrams_df, sum_parcels)
    ).applyInArrow(detect_templates, _SHARD_RESULT_SCHEMA)
    # Treat mostly identical articles as near-duplicates rather than as a template.
    host_window = Window.partitionBy("host")
    common_words = F.sum("common_words").over(host_window)
    has_near_duplicates = (common_words > 0) & (
        2 * common_words >= F.sum("article_words").over(host_window)
    )
    return templates_df.select(
        *SHARD_KEY, "template", has_near_duplicates.alias("near_copies")
    )


def _assign_shards(
    df: DataFrame, shard_bytes: int, min_shard_pages: int
) -> tuple[DataFrame, int]:
    """Return the parsed pages with their shard assignments, and the total HTML size in bytes.

    Pages of a large host also carry its ``host_bytes`` and its ``shards`` and ``articles`` counts.
    Pages with the same article are colocated so that per-shard counts are additive. An article with
    too many pages for one shard gets dedicated shards.
    """
    sizes_df, total_bytes = materialize_and_measure(
        _article_sizes(df), F.zeroifnull(F.sum("size"))
    )
    num_shards = F.least(
        F.ceil(F.sum("size") / shard_bytes), F.floor(F.sum("pages") / min_shard_pages)
    )
    hosts_df = sizes_df.groupBy("host").agg(
        num_shards.alias("shards"),
        F.count_if(~F.col("blank")).alias("articles"),
        F.sum("size").alias("host_bytes"),
    )
    articles_df = sizes_df.groupBy("article").agg(num_shards.alias("own_shards"))
    joined_df = (
        _parse_pages(df)
        .join(broadcast_if_small(hosts_df.filter("shards > 1")), "host", "left")
        .join(
            broadcast_if_small(articles_df.filter("own_shards > 1")), "article", "left"
        )
    )
    discard(sizes_df)
    dedicated_shard = F.pmod(F.xxhash64("key", "url", "page"), "own_shards")
    sharded_df = joined_df.withColumns(
        {
            "sole_article": F.when(F.col("own_shards").isNotNull(), F.col("article")),
            "shard": F.coalesce(dedicated_shard, F.pmod("article", "shards"), F.lit(0)),
        }
    ).select(
        *SHARD_KEY,
        "shards",
        "articles",
        "host_bytes",
        "key",
        "url",
        "article",
        "page",
        "copies",
    )
    return sharded_df, total_bytes


def _article_sizes(df: DataFrame) -> DataFrame:
    """Return each article's total ``size``, count of ``pages``, and whether all are ``blank``."""
    size = F.octet_length(null_to_empty("html")).cast("long") + _BYTES_PER_ROW
    describe_udf = make_text_udf(
        lambda: _parse_and_describe, "digest binary, blank boolean"
    )
    return (
        df.select("host", size.alias("size"), describe_udf("html").alias("parsed"))
        .groupBy("host", _article_key())
        .agg(
            F.sum("size").alias("size"),
            F.count("*").alias("pages"),
            F.every("parsed.blank").alias("blank"),
        )
    )


def _parse_pages(df: DataFrame) -> DataFrame:
    parse_udf = make_text_udf(lambda: _parse_and_pack, "digest binary, page binary")
    parsed_df = (
        df.withColumn("parsed", parse_udf("html"))
        .select("host", "key", "url", _article_key(), "parsed.page")
        .withColumn("copies", F.lit(1).cast("long"))
    )
    # Exact duplicates would all hash to the same shard, so collapse them before the shuffle.
    return parsed_df.mapInArrow(_deduplicate_batches, parsed_df.schema.toNullable())


def _article_key() -> Column:
    return F.xxhash64("host", "parsed.digest").alias("article")


def _parse_and_describe(sources: pa.Array) -> pa.Array:
    pages = (parse_page(source or "") for source in sources.to_pylist())
    return pa.array(
        [{"digest": _article_digest(page), "blank": not page.texts} for page in pages]
    )


def _parse_and_pack(sources: pa.Array) -> pa.Array:
    zstd_compress = zstandard.ZstdCompressor(level=1).compress

    def serialize_page(page: Page) -> dict:
        json_bytes = json.dumps(page, ensure_ascii=False).encode()
        return {"digest": _article_digest(page), "page": zstd_compress(json_bytes)}

    return pa.array(
        [serialize_page(parse_page(source or "")) for source in sources.to_pylist()]
    )


def _article_digest(page: Page) -> bytes:
    """Hash the article text, so pages that differ only in boilerplate count as duplicates."""
    return hashlib.blake2b(
        "\n".join(_non_boilerplate_blocks(page)).encode(), digest_size=16
    ).digest()


def _unpack(compressed: bytes) -> Page:
    return Page(*json.loads(zstandard.decompress(compressed)))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicate_rows(pa.table(batch)).to_batches()


def _merge_duplicate_rows(table: pa.Table) -> pa.Table:
    grouped = table.group_by(table.column_names[:-1], use_threads=False)
    return grouped.aggregate([("copies", "sum")]).rename_columns(table.column_names)


def _is_multi_shard_host(members: pa.Table) -> bool:
    """Return whether the shard belongs to a known host that spans multiple shards."""
    return bool(members["host"][0].as_py()) and members["shards"][0].is_valid


def _distinct_pages(members: pa.Table) -> tuple[pa.Table, list[Page]]:
    """Return a shard's deduplicated rows and deserialized pages in a deterministic page order."""
    rows = _merge_duplicate_rows(members).sort_by("page")
    return rows, [_unpack(page) for page in rows["page"].to_pylist()]


class _Shard:
    """A shard's deduplicated rows, with their pages tokenized into one stream of tags and words."""

    def __init__(self, members: pa.Table):
        self.rows, self.pages = _distinct_pages(members)
        self.articles = np.unique(self.rows["article"].to_numpy(), return_inverse=True)[
            1
        ]
        self.block_offsets = sizes_to_offsets([len(page.texts) for page in self.pages])
        blocks = chain.from_iterable(zip(page.tags, page.texts) for page in self.pages)
        tokens, self.offsets = split_words(
            pa.array(chain.from_iterable(blocks), pa.large_string())
        )
        self.tokens = tokens.dictionary_encode()
        self.owners = offsets_to_parent_indices(self.offsets[2 * self.block_offsets])
        self.words = np.diff(self.offsets)[1::2]
        self.in_article = _in_article(self.pages)

    def by_page(self, block_values: np.ndarray) -> list[np.ndarray]:
        return np.split(block_values, self.block_offsets[1:-1])


def _detect_shard_templates(
    shard: _Shard, ngram_counts: pa.Table, rules: TemplateRules
) -> pa.Table:
    template = _find_template_blocks(shard, ngram_counts, rules)
    return (
        shard.rows.select(SHARD_KEY)
        .slice(0, 1)
        .append_column("template", pa.array([np.packbits(template).tobytes()]))
        .append_column(
            "common_words", pa.array([shard.words[template & shard.in_article].sum()])
        )
        .append_column("article_words", pa.array([shard.words[shard.in_article].sum()]))
    )


def _remove_template_blocks(members: pa.Table, verdicts: pa.Table) -> pa.Table:
    """Remove template blocks from each page, keeping the article blocks of near-duplicates."""
    rows, pages = _distinct_pages(members)
    (shard_result,) = verdicts.to_pylist()
    offsets = sizes_to_offsets([len(page.texts) for page in pages])
    template = (
        np.unpackbits(np.frombuffer(shard_result["template"], np.uint8))[: offsets[-1]]
        > 0
    )
    if shard_result["near_copies"]:
        template &= ~_in_article(pages)
    page_masks = np.split(template, offsets[1:-1])
    removed_chars = [
        sum(map(len, compress(page.texts, mask)))
        for page, mask in zip(pages, page_masks)
    ]
    return (
        rows.select(["key", "url", "copies"])
        .append_column(
            "text", pa.array(map(_unique_text, pages, page_masks), pa.string())
        )
        .append_column("n_template_chars", pa.array(removed_chars, pa.int64()))
    )


def _find_template_blocks(
    shard: _Shard, ngram_counts: pa.Table, rules: TemplateRules
) -> np.ndarray:
    """Return a mask of blocks covered by n-grams found on enough of the host's distinct pages."""
    if not shard.rows["host"][0].as_py() or not len(shard.words):
        return np.zeros(len(shard.words), bool)
    if shard.rows["shards"][0].is_valid:
        num_articles = shard.rows["articles"][0].as_py()
        doc_freqs = count_pages_sharing_ngrams(
            ngram_counts, shard.tokens, shard.owners, rules.run_tokens
        )
    else:
        num_articles = len(set(shard.articles[np.diff(shard.block_offsets) > 0]))
        token_ids = shard.tokens.indices.to_numpy()
        doc_freqs = max_doc_frequency_per_token(
            token_ids, shard.owners, rules.run_tokens, shard.articles
        )

    def find_covered_blocks(min_pages: int, min_share: float) -> np.ndarray:
        is_frequent = doc_freqs >= max(min_pages, math.ceil(min_share * num_articles))
        return (
            np.diff(sizes_to_offsets(is_frequent)[shard.offsets])[1::2]
            >= rules.min_coverage * shard.words
        )

    article_template = find_covered_blocks(
        rules.min_pages_in_article, rules.min_share_in_article
    )
    repeated = find_covered_blocks(2, 0)
    in_content = np.concatenate(
        [*map(_in_content_region, shard.pages, shard.by_page(repeated))]
    )
    # On a small host, two pages can reach the share threshold by chance.
    content_template = find_covered_blocks(
        3 if num_articles > 2 else 2, rules.min_share
    )
    return np.where(
        shard.in_article,
        article_template,
        np.where(in_content, content_template, repeated),
    )


def _in_content_region(page: Page, repeated: np.ndarray) -> np.ndarray:
    """Flag siblings of unique blocks, and blocks spanned by the sibling group with the most text."""
    sibling_groups = np.array(page.families, int)
    is_content = ~np.array(page.furniture, bool)
    in_region = np.bincount(sibling_groups, is_content & ~repeated)[sibling_groups] > 0
    if is_content.any():
        group_chars = np.bincount(
            sibling_groups, is_content * [len(text) for text in page.texts]
        )
        main_blocks = np.flatnonzero(sibling_groups == group_chars.argmax())
        in_region[main_blocks[0] : main_blocks[-1] + 1] = True
    return in_region & is_content


def _in_article(pages: list[Page]) -> np.ndarray:
    """Return a mask of the blocks inside the element each page marks up as its article."""
    return np.array(
        [
            page.marked and not is_boilerplate
            for page in pages
            for is_boilerplate in page.furniture
        ],
        bool,
    )


def _non_boilerplate_blocks(page: Page) -> tuple[str, ...]:
    return tuple(
        text
        for text, is_boilerplate in zip(page.texts, page.furniture)
        if not is_boilerplate
    )


def _unique_text(page: Page, template: np.ndarray) -> str:
    """Join the blocks of a page that are neither template nor markup-detected boilerplate."""
    return "\n".join(compress(page.texts, ~template & ~np.array(page.furniture, bool)))
