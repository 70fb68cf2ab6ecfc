"""Update word counts incrementally as files are added, replaced and removed.

Two auxiliary tables support the counts: ``<table>_versions`` tracks the current upload for each
path, and ``<table>_postings`` stores the word counts per upload. Each file is tokenized once. When
it is replaced, its postings are subtracted, then deleted when the versions are next compacted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.operators.joins import filter_by_keys
from feedsift.operators.ranking import first_per_key
from feedsift.operators.words import count_per_element, extract_words
from feedsift.scratch import materialize
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import WHOLE_TABLE, Database
from feedsift.sinks.totals import Totals, reduce_rows
from feedsift.streaming.runner import StreamOptions, load_stream

_COUNT_SCHEMA = "word string, count bigint, files bigint"
_VERSION_SCHEMA = (
    "file_path string, version struct<uploaded_ts: timestamp, file_id: bigint>"
)
_POSTING_SCHEMA = "file_id bigint, word string, count bigint"

_MERGE_COUNTS_SQL = """
    SELECT * FROM (SELECT word, sum(count) AS count, sum(files) AS files FROM {rows} GROUP BY word)
    WHERE count != 0 OR files != 0
"""
_LATEST_VERSIONS_SQL = (
    "SELECT file_path, max(version) AS version FROM {rows} GROUP BY file_path"
)


def incremental_word_counts(
    uploads: DataFrame, database: Database, table: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that maintains each word's total ``count`` and number of ``files``.

    Only the current version of each path is counted: the upload with the greatest ``uploaded_ts``,
    with ties broken by the greatest ``file_id``, regardless of arrival order.
    """
    counts = Totals.open(database, table, _COUNT_SCHEMA, _MERGE_COUNTS_SQL)
    versions = Totals.open(
        database, f"{table}_versions", _VERSION_SCHEMA, _LATEST_VERSIONS_SQL
    )
    postings = database.table(f"{table}_postings", _POSTING_SCHEMA)

    def filter_current_versions(df: DataFrame) -> DataFrame:
        current_ids = reduce_rows(_LATEST_VERSIONS_SQL, versions.parts()).select(
            "version.file_id"
        )
        return df.join(current_ids, "file_id", "left_semi")

    def stage_batch(load: Load, batch: DataFrame, _batch_id: int) -> None:
        new_uploads = materialize(_filter_newer_uploads(batch, versions.parts()))
        new_postings = count_per_element(
            extract_words(new_uploads, "file_text", ["file_id"])
        )
        staged_postings = load.append(postings, new_postings)
        counts.add(
            load, _compute_count_deltas(new_uploads, staged_postings, postings.read())
        )
        if versions.add(load, new_uploads):
            load.rewrite(postings, WHOLE_TABLE, filter_current_versions)

    return load_stream(
        uploads, [*counts.tables, *versions.tables, postings], stage_batch, options
    )


def _filter_newer_uploads(uploads: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the uploads that become current, with any superseded version in ``replaces``."""
    current = reduce_rows(
        _LATEST_VERSIONS_SQL, filter_by_keys(versions, uploads, "file_path")
    )
    incoming = uploads.withColumn("version", F.struct("uploaded_ts", "file_id"))
    return (
        first_per_key(incoming, ["file_path"], [F.desc("version")])
        .join(current.toDF("file_path", "replaces"), "file_path", "left")
        .filter(F.col("replaces").isNull() | (F.col("version") > F.col("replaces")))
    )


def _compute_count_deltas(
    new_uploads: DataFrame, new_postings: DataFrame, postings: DataFrame
) -> DataFrame:
    retractions = filter_by_keys(
        postings, new_uploads.select("replaces.file_id"), "file_id"
    )
    additions = new_postings.selectExpr("word", "count", "1L AS files")
    return additions.union(retractions.selectExpr("word", "-count", "-1L"))
