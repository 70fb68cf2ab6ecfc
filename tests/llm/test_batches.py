"""Test that byte limits bound task memory without changing results."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.llm import batches
from feedsift.llm.batches import BATCH_BYTES, StringMemoizer, limit_arrow_batch_bytes

STRINGS = st.lists(
    st.sampled_from(["", "a", "b", "a" * 17]) | st.text("aé", max_size=20)
)


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, max_size=4), st.sampled_from([0, 100, 1 << 20]))
def test_memoizer_matches_wrapped_function_for_any_cache_limit(
    input_batches, limit_bytes
):
    memoizer = StringMemoizer(pc.utf8_upper, limit_bytes, per_call=3)
    for strings in input_batches:
        assert memoizer(pa.array(strings, pa.string())).to_pylist() == list(
            map(str.upper, strings)
        )


def test_memoizer_computes_each_distinct_string_once():
    computed = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        computed.extend(strings.to_pylist())
        return pc.binary_length(strings)

    memoizer = StringMemoizer(compute_lengths)
    assert memoizer(pa.array(["bb", "a", "bb", "c" * 17])).to_pylist() == [2, 1, 2, 17]
    assert memoizer(pa.array(["d", "c" * 17, "a", ""])).to_pylist() == [1, 17, 1, 0]
    assert computed == ["bb", "a", "c" * 17, "d", ""]


def test_memoizer_hashes_only_current_batch_and_handles_collisions(monkeypatch):
    hashed = []

    def hash_by_length(strings: pa.Array):
        hashed.extend(strings.to_pylist())
        return pc.binary_length(strings).to_numpy()

    monkeypatch.setattr(batches, "_hashes_of", hash_by_length)
    memoizer = StringMemoizer(pc.utf8_upper)
    input_batches = [["a", "b", "cc"], ["b", "dd", "a", "eee"], ["cc", "dd", "f"]]
    for strings in input_batches:
        assert memoizer(pa.array(strings)).to_pylist() == list(map(str.upper, strings))
    assert hashed == sum(input_batches, [])


def test_arrow_batches_stay_within_byte_limit(spark):
    @F.arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    df = spark.range(3000, numPartitions=1)
    sizes_df = df.select(
        get_batch_bytes(F.rpad(F.col("id").cast("string"), 5000, "x")).alias("size")
    )
    with limit_arrow_batch_bytes(spark):
        row_count, max_batch_bytes = sizes_df.agg(
            F.count("size"), F.max("size")
        ).first()
    assert row_count == 3000 and max_batch_bytes <= BATCH_BYTES
