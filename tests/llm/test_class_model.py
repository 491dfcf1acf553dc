"""Test the class-based language model and exchange clustering against brute-force counts."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import class_model
from ordermill.llm.class_model import (
    score_documents,
    train_class_model,
    get_word_classes,
)
from ordermill.llm.word_classes import (
    count_contexts,
    log_likelihood,
    compute_move_gains,
)
from tests.llm.corpus import (
    MANY_PARTITIONS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, settings


def test_move_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(0)
    next_units = np.append(rng.integers(0, 12, 500), 0)
    prev_units = np.roll(next_units, 1)
    assignments = np.append(0, rng.integers(1, 4, 11))

    def count_bigrams(classes: np.ndarray) -> np.ndarray:
        return np.bincount(
            classes[prev_units] * 4 + classes[next_units], minlength=16
        ).reshape(4, 4)

    contexts = count_contexts(prev_units, next_units), count_contexts(
        next_units, prev_units
    )
    units, all_gains = compute_move_gains(
        *contexts, assignments, count_bigrams(assignments)
    )
    assert units.tolist() == list(range(12))
    for unit, gains in zip(units, all_gains):
        for target_class, gain in enumerate(gains):
            reassigned = np.where(np.arange(12) == unit, target_class, assignments)
            delta = log_likelihood(count_bigrams(reassigned)) - log_likelihood(
                count_bigrams(assignments)
            )
            assert gain == pytest.approx(delta, abs=1e-8)


def test_clusters_parts_of_speech_into_disjoint_classes(spark):
    rng = random.Random(0)
    pos_groups = [
        "the a one",
        "cat dog hen fox cow",
        "runs eats naps sits",
        "now here too",
    ]
    sentences = [
        " ".join(rng.choice(group.split()) for group in pos_groups) for _ in range(300)
    ]
    model = train_class_model(make_documents(spark, enumerate(sentences)), classes=9)
    class_by_word = {
        row.word: row["class"] for row in get_word_classes(model).collect()
    }
    group_classes = [
        {class_by_word[word] for word in group.split()} for group in pos_groups
    ]
    assert sum(map(len, group_classes)) == len(set().union(*group_classes))

    eval_df = make_documents(
        spark, enumerate(["The cat naps here", "here naps cat the", "qq rr ss tt"])
    )
    fluent, scrambled, unknown = (
        score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.perplexity < 4 < 20 < min(scrambled.perplexity, unknown.perplexity)


def test_every_word_at_min_count_gets_a_unit_in_large_vocabulary(spark):
    text = " ".join(f"w{i}" for i in range(17_000))
    records = enumerate(
        [text, *[f"{text} rare"] * (class_model.MIN_CLUSTERED_COUNT - 1)]
    )
    model = train_class_model(make_documents(spark, records), classes=3, max_sweeps=0)
    assert len(model.classes.assigned) == 1 + class_model.SUFFIX_BUCKETS + 17_000


def test_joined_words_with_same_suffix_get_distinct_classes(spark, monkeypatch):
    monkeypatch.setattr(class_model, "MAX_FREQUENT_WORDS", 1)
    words = ["king", "sing", "o" * 40 + "ing"]
    with settings(spark, MANY_PARTITIONS):
        model = train_class_model(
            make_documents(spark, enumerate([" ".join(words)] * 200)), classes=9
        )
    assert len({row["class"] for row in get_word_classes(model).collect()}) == 3

    eval_df = make_documents(
        spark, enumerate([" ".join(words), " ".join(reversed(words))])
    )
    fluent, scrambled = score_documents(eval_df, model).orderBy("doc_id").collect()
    assert fluent.perplexity < 1.1 < 20 < scrambled.perplexity


@pytest.mark.parametrize("min_count", [class_model.MIN_CLUSTERED_COUNT, 1])
def test_scores_match_reference_for_frequent_and_joined_words(
    spark, monkeypatch, min_count
):
    monkeypatch.setattr(class_model, "MAX_FREQUENT_WORDS", 500)
    monkeypatch.setattr(class_model, "MIN_CLUSTERED_COUNT", min_count)
    train_records = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i, 40)) for i in range(10, 30)),
    ]
    eval_records = [
        *train_records,
        (40, "KA unheard of lo"),
        *[(41, generate_text(41, 300))] * 3,
    ]
    with settings(spark, MANY_PARTITIONS):
        corpus_df = make_documents(spark, train_records)
        model = train_class_model(corpus_df, classes=5, max_sweeps=1)

    def tokenize(text: str | None) -> list[str | None]:
        return [*split_words(text, lower=True), None]

    words = sorted({word for _, text in eval_records for word in tokenize(text)[:-1]})
    units, frequent = model.lexicon.look_up(pa.array(words))
    assert 20 < (frequent > 0).sum() < len(words) / 2
    unit_by_word = {row.word: row.unit for row in model.vocabulary.collect()}
    units = [unit_by_word.get(word) or unit for word, unit in zip(words, units)]
    class_by_token = {None: 0, **dict(zip(words, model.classes.assigned[units]))}
    train_tokens = [token for _, text in train_records for token in tokenize(text)]
    token_counts = Counter(train_tokens)
    class_counts = Counter(map(class_by_token.get, train_tokens))
    bigram_counts = Counter(pairwise(map(class_by_token.get, [None, *train_tokens])))
    class_vocab_sizes = Counter(map(class_by_token.get, token_counts))

    def compute_probability(prev_token: str | None, token: str | None) -> float:
        a = class_by_token[prev_token]
        b = class_by_token[token]
        transition = (
            bigram_counts[a, b] + 5 * (class_counts[b] + 1) / (len(train_tokens) + 5)
        ) / (class_counts[a] + 5)
        unseen_count = (class_vocab_sizes[b] / 2 + 1) / (2 * class_vocab_sizes[b] + 1)
        smoothed_count = (
            token_counts[token] - 0.5 if token_counts[token] else unseen_count
        )
        return transition * (
            1 if token is None else smoothed_count / (class_counts[b] + 1)
        )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens = tokenize(text)
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (len(train_tokens) + len(token_counts) + 1)
            )
            for token in tokens
        )
        score = sum(
            math.log10(compute_probability(*pair)) for pair in pairwise([None, *tokens])
        )
        num_known = sum(token in token_counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            num_known,
            len(train_tokens),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    with settings(spark, MANY_PARTITIONS):
        result_df = score_documents(make_documents(spark, eval_records), model)
        assert_rows(result_df, [build_expected_row(*record) for record in eval_records])
    assert model.classes.transitions().sum(axis=1) == pytest.approx(1)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_class_model(make_documents(spark, []), max_sweeps=1)
    assert score_documents(make_documents(spark, []), model).collect() == []
    for row in score_documents(
        make_documents(spark, EDGE_CASE_ROWS[:5]), model
    ).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert -math.inf < row.score < 0
