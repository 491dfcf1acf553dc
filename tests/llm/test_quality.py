"""Test quality rules against a Python reference, and the likelihood ratio on held-out labels."""

import math
from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from ordermill.llm.corpus import read_table, filter_by_doc_ids
from ordermill.llm.quality import (
    drop_low_quality,
    fit_ratio_model,
    build_quality_report,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    load_labelled_corpus,
    generate_text,
    split_words,
)
from tests.support import assert_rows, get_data_dir, get_executed_plan, rows

DISTINCT_WORDS = [f"w{i}" for i in range(60)]
BOUNDARY_CASES = [
    (10, " ".join(DISTINCT_WORDS[:49])),
    (11, " ".join(DISTINCT_WORDS[:50])),
    (12, " ".join(DISTINCT_WORDS[:45] + DISTINCT_WORDS[:15])),
    (13, " ".join(DISTINCT_WORDS[:44] + DISTINCT_WORDS[:16])),
    (14, "a a a"),
    (15, "a a a a"),
    (16, "x|y\n \nx|y\n \nx|y\r\nx|y <b>"),
]


def _reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    records = [*EDGE_CASE_ROWS, *BOUNDARY_CASES]
    corpus_df = make_documents(spark, records)
    empty_df = make_documents(spark, [])
    model = fit_ratio_model(corpus_df, empty_df, buckets=64)
    expected = [
        (*metrics, not metrics[-1], 0)
        for metrics in (_reference_metrics(*record) for record in records)
    ]
    assert_rows(build_quality_report(corpus_df, model), expected)
    passing_records = [
        record for record in records if not _reference_metrics(*record)[-1]
    ]
    assert rows(drop_low_quality(corpus_df, model)) == rows(
        make_documents(spark, passing_records)
    )
    assert (
        build_quality_report(
            empty_df, fit_ratio_model(empty_df, empty_df, buckets=64)
        ).collect()
        == []
    )


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    def hash_ngrams(text: str) -> list[int]:
        words = [word.encode() for word in split_words(text)]
        unigram_hashes = [xxhash.xxh64_intdigest(word, 42) for word in words]
        bigram_hashes = [
            left >> 16 ^ right >> 32 for left, right in pairwise(unigram_hashes)
        ]
        return [ngram_hash % 128 for ngram_hash in unigram_hashes + bigram_hashes]

    records = [(i, generate_text(i, 80) + " $$$" * (i % 3)) for i in range(12)]
    corpus_counts = Counter(
        bucket for _, text in records for bucket in hash_ngrams(text)
    )
    target_counts = Counter(
        bucket for _, text in records[::3] for bucket in hash_ngrams(text)
    )

    def log_ratio(bucket: int) -> float:
        corpus_prob = (corpus_counts[bucket] + 1) / (corpus_counts.total() + 128)
        return math.log(
            (target_counts[bucket] + 128 * corpus_prob)
            / (target_counts.total() + 128)
            / corpus_prob
        )

    corpus_df = make_documents(spark, records)
    model = fit_ratio_model(
        corpus_df, make_documents(spark, records[::3]), buckets=128, smoothing=1
    )
    report_df = build_quality_report(corpus_df, model, min_score=0)
    for row in report_df.collect():
        doc_buckets = hash_ngrams(records[row.doc_id][1])
        assert row.score == pytest.approx(
            sum(map(log_ratio, doc_buckets)) / len(doc_buckets), abs=1e-4
        )
        assert row.kept == (row.score >= 0)
    assert not any(
        node in get_executed_plan(report_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_separates_high_and_low_quality_held_out_documents(spark):
    corpus_df, labels_df = load_labelled_corpus(spark)
    trusted_df = filter_by_doc_ids(
        corpus_df, labels_df.filter("quality = 1 AND doc_id % 5 > 0")
    )
    model = fit_ratio_model(corpus_df, trusted_df)
    held_out_df = labels_df.filter("doc_id % 5 = 0")
    labelled_df = build_quality_report(
        filter_by_doc_ids(corpus_df, held_out_df), model
    ).join(held_out_df, "doc_id")
    predictions_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS stays"
    )
    retention_rates = dict(predictions_df.groupBy("quality").avg("stays").collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_small_trusted_set_rejects_low_quality_but_retains_most_unseen_documents(spark):
    data_dir = get_data_dir("sf0.001")
    corpus_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = labels_df.filter("quality = 1")

    def compute_retention_rates(trusted_df) -> dict:
        report_df = build_quality_report(
            corpus_df,
            fit_ratio_model(corpus_df, filter_by_doc_ids(corpus_df, trusted_df)),
        )
        labelled_df = report_df.filter("NOT base_failed").join(
            labels_df, "doc_id", "left"
        )
        predictions_df = labelled_df.selectExpr("quality", "int(kept) AS stays")
        return dict(predictions_df.groupBy("quality").avg("stays").collect())

    retention_rates = compute_retention_rates(high_quality_df)
    assert (retention_rates[0], retention_rates[1]) == (0, 1) and retention_rates[
        None
    ] > 0.85
    assert compute_retention_rates(high_quality_df.orderBy("doc_id").limit(3))[1] == 1
