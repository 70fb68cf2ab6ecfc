from collections import Counter
from random import Random

import pytest

from feedsift.llm import plans
from feedsift.llm.expressions import host
from feedsift.llm.quality import fit_prior, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_corpus_metrics_match_brute_force_and_clean_documents_are_kept(
    spark, medium_data
):
    expected = [
        brute_force_quality_metrics(doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(medium_data, "documents")
    ]
    result_df = plans.quality_verdicts(spark, medium_data)
    assert result_df.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert collect_row_counts(result_df, *BASE_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_edge_case_metrics_match_brute_force(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na\r\n<a> | &",
        "a b c",
        "a b c",
        generate_text(rng, 300_000, 90),
    ]
    texts += [generate_text(rng, length, 4) for length in range(60)]
    rows = [*enumerate(texts), (None, "x y"), (1, ""), (1, "other")]
    result_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows)), "source"
    )
    assert collect_row_counts(result_df, *BASE_COLUMNS) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )


def test_rejects_clean_documents_from_low_quality_host_unless_sample_is_small(spark):
    rng = Random(2)
    counts_by_url = {f"http://good{i}.test/": (36, 4) for i in range(20)}
    counts_by_url |= {
        "https://SPAM.test/x": (10, 30),
        "http://new.test": (1, 2),
        None: (2, 30),
    }
    rows = [
        (0, text, None, url)
        for url, (num_clean, num_failing) in counts_by_url.items()
        for text in [generate_text(rng, 60)] * num_clean + ["short"] * num_failing
    ]
    result_df = evaluate_quality(
        create_documents_df(spark, rows), host("source")
    ).filter("NOT base_failed")
    kept_by_host = dict(result_df.select("host", "kept").collect())
    assert [hostname for hostname, is_kept in kept_by_host.items() if not is_kept] == [
        "spam.test"
    ]
    assert len(kept_by_host) == len(counts_by_url)


def test_fit_prior_recovers_beta_parameters_from_simulated_hosts(spark):
    rng = Random(3)
    sizes = [rng.choice([1, 5, 40, 300]) for _ in range(5000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    outlier = 10**9, 10**9
    prior = fit_prior(
        spark.createDataFrame([*host_counts, outlier], "documents long, failures long")
    )
    assert prior.mean == pytest.approx(0.2, abs=0.02)
    assert prior.strength == pytest.approx(10, rel=0.3)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, []), "source").collect() == []
