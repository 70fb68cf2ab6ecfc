from collections import Counter
from random import Random

import pytest

from feedsift.llm import plans, sql, substring_dedup
from feedsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    run_reference_sql,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_results_equal


def brute_force_substring_dedup(rows, window: int) -> Counter:
    def get_ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    expected = Counter()
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else get_ngrams(text)
        starts = [i for i, ngram in enumerate(ngrams) if first_doc_ids[ngram] < doc_id]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        expected[
            doc_id, len(words(text)), len(removed_indices), " ".join(kept_words)
        ] += 1
    return expected


def deduplicate(spark, rows, window: int, **options) -> Counter:
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), window, **options
    )
    return collect_row_counts(result_df, "doc_id", "n_words", "n_removed", "kept_text")


def test_corpus_dedup_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql(sql.DEDUPLICATED_PASSAGES, medium_data)
    assert_results_equal(plans.deduplicated_passages(spark, medium_data), expected)


@pytest.mark.parametrize("window, first_length", [(13, 4), (5, 1), (3, 4)])
def test_chunked_dedup_matches_brute_force_on_edge_cases(spark, window, first_length):
    rng = Random(window)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, rng.randrange(90), vocabulary=2) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 20)}\n{passage} {generate_text(rng, 5)}"
        for _ in range(30)
    ]
    texts += [
        " ".join(passage.split()[:length]) for length in range(window - 1, window + 2)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    rows += [(None, passage), (-5, passage), (40, passage), (40, passage), rows[50]]
    actual = deduplicate(
        spark, rows, window, first_length=first_length, chunk_bytes=4000
    )
    assert actual == brute_force_substring_dedup(rows, window)


def test_windows_do_not_span_documents_or_match_within_a_document(spark):
    rows = [
        (1, "a b c"),
        (2, "d e f"),
        (3, "b c d e"),
        (4, "p q r s p q r s"),
        (5, "x p q r s y"),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows, partitions=1), 4
    )
    removed_spans = {
        row.doc_id: [tuple(span) for span in row.removed] for row in result_df.collect()
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 5)]}


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_next_level", pytest.fail)
    rows = [
        (doc_id, generate_text(Random(doc_id), 40, vocabulary=10**9))
        for doc_id in range(5)
    ]
    assert deduplicate(spark, rows, 13) == brute_force_substring_dedup(rows, 13)


def test_empty_input_returns_no_rows(spark):
    assert not deduplicate(spark, [], 13)
