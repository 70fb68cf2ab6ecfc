"""Filter and replicate full rows using decisions computed on narrow projections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.scratch import materialize_and_measure

# Caps the size of each exploded array of copies, regardless of how often a row is repeated.
_COPIES_PER_RUN = 1 << 16


def row_key(df: DataFrame, key: str) -> Column:
    """Build a composite key from ``key`` and a hash of the row.

    It distinguishes rows whose ``key`` is null or duplicated. Identical rows get the same value.
    """
    columns = [df[f"`{name.replace('`', '``')}`"] for name in df.columns]
    # Cast to string so any type is hashable. The hash skips nulls, so add a null flag per column.
    hash_inputs = [
        expr for column in columns for expr in (column.cast("string"), column.isNull())
    ]
    return F.struct(df[key].alias("id"), F.xxhash64(*hash_inputs).alias("digest"))


def apply_row_decisions(df: DataFrame, key: str, decisions_df: DataFrame) -> DataFrame:
    """Return the requested number of copies of each row in ``df``, with columns unchanged.

    ``decisions_df`` has at most one entry per :func:`row_key`, stored in ``row``. ``present`` is
    the number of input rows with that key, and ``copies`` is the number to output. Rows without an
    entry are dropped.
    """
    row_col = unique_column_name(df, "row")
    copies_col = unique_column_name(df, "copies")
    selected_df, duplicate_key_count = materialize_and_measure(
        decisions_df.select("row", "copies", "present").filter("copies > 0"),
        F.count_if(F.col("present") > 1),
    )

    def join_decisions(condition: str) -> DataFrame:
        copies_df = (
            selected_df.filter(condition).drop("present").toDF(row_col, copies_col)
        )
        return df.withColumn(row_col, row_key(df, key)).join(copies_df, row_col)

    matched_df = join_decisions("present = 1")
    if duplicate_key_count:
        matched_df = matched_df.unionByName(
            join_decisions("present > 1").dropDuplicates([row_col])
        )
    return repeat_rows(matched_df.drop(row_col), copies_col)


def repeat_rows(df: DataFrame, copies_col: str) -> DataFrame:
    """Replicate each row by the count in ``copies_col``, then drop that column."""
    copies = F.col(copies_col)
    chunk_sizes = F.transform(
        F.sequence(F.lit(0), copies, F.lit(_COPIES_PER_RUN)),
        lambda offset: F.least(copies - offset, F.lit(_COPIES_PER_RUN)).cast("int"),
    )
    chunks_df = df.withColumn(copies_col, F.explode(chunk_sizes))
    return chunks_df.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(copies_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
