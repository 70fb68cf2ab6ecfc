"""Read topic messages from Kafka or from files, in streaming or batch mode."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift import schemas
from feedsift.sources.paths import read_files

END_OF_INPUT = datetime(9999, 1, 1, tzinfo=UTC)

_KAFKA_OFFSET_BITS = 48
# Column metadata key set on ``received_ts`` when the source never populates it.
_NO_RECEIPT_TIMES_KEY = "feedsift.no_receipt_times"


@dataclass(frozen=True)
class MessageSource:
    """Configuration for a message source.

    With the ``kafka`` format, ``location`` is the topic. With a file format such as ``parquet`` or
    ``json``, it is a file, directory or glob with the schema ``schemas.MESSAGE``. ``options`` are
    passed through to Spark's reader. See :func:`from_kafka_records` for the two headers.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    receipt_header: str | None = None
    id_header: str | None = None


class NoReceiptTimes(ValueError):
    """Raised when a job that evaluates lateness is given a source without receipt timestamps."""


def read_messages(
    spark: SparkSession, source: MessageSource, streaming: bool = False
) -> DataFrame:
    """Read one row per message delivery, with the columns of ``schemas.MESSAGE``.

    Batch file reads filter out the end-of-input sentinel, which only applies to streams.
    """
    if source.format == "kafka":
        reader = (spark.readStream if streaming else spark.read).format("kafka")
        reader = reader.options(subscribe=source.location, includeHeaders=True)
        records = reader.load(**source.options)
        return from_kafka_records(records, source.receipt_header, source.id_header)
    messages = read_files(
        spark,
        source.location,
        schemas.MESSAGE,
        streaming,
        source.format,
        source.options,
    )
    return (
        messages
        if streaming
        else messages.filter(~F.col("publish_ts").eqNullSafe(END_OF_INPUT))
    )


def end_of_input(spark: SparkSession) -> DataFrame:
    """Build the sentinel message that ends a bounded stream.

    Spark's watermark only advances with new data, so a stream's final windows never close on their
    own. The sentinel has no payload, so it is not a tweet, but its far-future timestamp advances
    the watermark past all open windows. It must be the last message.
    """
    return spark.range(1, numPartitions=1).select(
        F.lit(-1).cast("bigint").alias("message_id"),
        F.lit(END_OF_INPUT).alias("publish_ts"),
        F.lit(END_OF_INPUT).alias("received_ts"),
        F.lit(None).cast("string").alias("ordering_key"),
        F.lit(None).cast("string").alias("payload"),
    )


def from_kafka_records(
    records: DataFrame, receipt_header: str | None = None, id_header: str | None = None
) -> DataFrame:
    """Convert records from Spark's Kafka source to messages.

    Spark only knows the start time of each micro-batch, so ``received_ts`` is parsed from the
    ``receipt_header`` header (epoch microseconds as a decimal string) and is null if it is absent.
    The id is parsed from ``id_header`` in the same way, falling back to the partition and offset.
    """
    default_id = F.shiftleft(
        F.col("partition").cast("bigint"), _KAFKA_OFFSET_BITS
    ) + F.col("offset")
    received_ts = F.timestamp_micros(_header_number(receipt_header))
    return records.select(
        F.coalesce(_header_number(id_header), default_id).alias("message_id"),
        F.col("timestamp").alias("publish_ts"),
        received_ts.alias(
            "received_ts",
            metadata={} if receipt_header else {_NO_RECEIPT_TIMES_KEY: True},
        ),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").cast("string").alias("payload"),
    )


def require_receipt_times(messages: DataFrame) -> DataFrame:
    """Return ``messages``, or raise :class:`NoReceiptTimes` if the source has no receipt times."""
    if messages.schema["received_ts"].metadata.get(_NO_RECEIPT_TIMES_KEY):
        raise NoReceiptTimes(
            "this job needs receipt times; name the header that holds them"
        )
    return messages


def _header_number(name: str | None) -> Column:
    """Parse the last header with this name as an integer, or return null if missing or invalid."""
    if name is None:
        return F.lit(None).cast("bigint")
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return (
        F.try_element_at(matching_headers, F.lit(-1))["value"]
        .cast("string")
        .try_cast("bigint")
    )
