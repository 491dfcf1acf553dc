"""Grade the toxicity of documents with cumulative-link ordinal regression.

A document's sparse features produce one latent score s, using weights shared by all grades. Ordered
thresholds map it to grades: P(grade > k) = sigmoid(s - threshold k). This is the proportional
odds model of McCullagh, "Regression models for ordinal data" (1980).

The features are hashed words, word stems and bigrams, with counts normalized by the square root of
the text length. Weights are non-negative, so benign words can't offset toxic ones. Each text is
scored both as a whole and per passage, and the maximum is used so that a toxic passage isn't
diluted by a long text.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_string_buffers,
    split_words,
    iter_text_slices,
    split_text_batches,
)
from ordermill.llm.corpus import bounded_sample, select_id_and_text, text_or_empty
from ordermill.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from ordermill.sources.shared import passing_stages

STEM_LETTERS = 4
PASSAGE_WORDS = 200
# Added to the text length so that a single word in a very short text isn't overweighted.
LENGTH_PADDING = 50
# Upper bound on feature values, so that repeating a harmless word can't inflate the score.
SATURATION = 0.4
# Feature selection thresholds: the number of toxic examples containing the feature, its toxicity
# odds ratio, and its G-test statistic (10.8 corresponds to p = 0.001).
MIN_TOXIC_EXAMPLES = 3
MIN_ODDS_RATIO = 3
MIN_ASSOCIATION = 10.8

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREDICTION_SCHEMA = "severity double, grade int, toxic_probability double"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (`features`) and the ordinal regression fitted on them (`fit`)."""

    features: np.ndarray
    fit: OrdinalModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's latent score: the maximum of its full-text and passage scores."""
        matches = _FeatureMatches(texts, self.features)
        scores = matches.by_text().times(self.fit.weights)
        passages, text_indices = matches.by_passage()
        np.maximum.at(scores, text_indices, passages.times(self.fit.weights))
        return scores

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's expected grade, median grade and probability of a grade above 0."""
        scores = np.zeros(len(texts))
        for text_slice in iter_text_slices(texts):
            scores[text_slice] = self.scores(texts[text_slice])
        grades = self.fit.grades
        probabilities = self.fit.probabilities(scores)
        median = grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)].astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [probabilities @ grades, median, probabilities[:, grades > 0].sum(axis=1)],
            ["severity", "grade", "toxic_probability"],
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    flag_grades: int = 1,
    max_examples: int = 30_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents. Grade 0 is clean; higher grades are more toxic.

    At most `max_examples` labelled ids are sampled by hash. Spark extracts their features and
    selects the `max_features` most associated with toxicity; the regression uses only those.

    Binary labels carry no severity. If `flag_grades` is above 1, the positive examples are ranked
    by an initial fit and binned into that many grades of equal size.

    Labels with a null id or grade are ignored. Examples are deduplicated by id, keeping the highest
    grade and the last text in sort order. Without labels, the model predicts every text as clean.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("grade")
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    with passing_stages(documents.sparkSession) as stage:
        examples = stage(
            select_id_and_text(documents)
            .join(F.broadcast(bounded_sample(max_grades, max_examples)), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
        )
        features = _select_features(examples, max_features)
        table = examples.mapInArrow(
            partial(_vectorize_examples, features),
            "doc_id long, grade int, columns array<int>, values array<float>",
        ).toArrow()
    table = table.sort_by("doc_id")
    columns, offsets = flatten_list_array(table["columns"].combine_chunks())
    values, _ = flatten_list_array(table["values"].combine_chunks())
    feature_matrix = SparseMatrix(
        len(table),
        len(features),
        sizes_to_parent_indices(np.diff(offsets)),
        columns,
        values,
    )
    grades = table["grade"].to_numpy()
    if flag_grades > 1:
        grades = _flags_to_grades(feature_matrix, grades > 0, flag_grades)
    return ToxicityModel(features, fit_ordinal(feature_matrix, grades))


def build_toxicity_report(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score every row of `documents`, regardless of its id, without a shuffle.

    Returns `doc_id`, the expected `severity`, the median `grade`, `toxic_probability` (of a grade
    above 0), and `toxic` (whether that probability exceeds `threshold`). Texts are not truncated.
    Null text is treated as empty and gets the model's lowest severity.
    """
    predictions = select_id_and_text(documents).select(
        "doc_id", _predict_toxicity(model).alias("verdict")
    )
    is_toxic = (F.col("verdict.toxic_probability") > threshold).alias("toxic")
    return predictions.select("doc_id", "verdict.*", is_toxic)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `build_toxicity_report` flags as toxic, keeping all columns."""
    return documents.filter(_predict_toxicity(model).toxic_probability <= threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return model.verdicts(texts)

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())


def _flags_to_grades(
    feature_matrix: SparseMatrix, is_toxic: np.ndarray, num_grades: int
) -> np.ndarray:
    grades = is_toxic.astype(np.int32)
    if is_toxic.any():
        scores = feature_matrix.times(fit_ordinal(feature_matrix, grades).weights)[
            is_toxic
        ]
        bin_edges = np.quantile(scores, np.arange(1, num_grades) / num_grades)
        grades[is_toxic] += np.searchsorted(bin_edges, scores)
    return grades


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most associated with the toxic examples."""
    toxic_rate = examples.agg(F.avg((F.col("grade") > 0).cast("double"))).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return np.empty(0, np.int64)

    def g_test_term(observed_col: str, expected_rate: float) -> Column:
        expected = F.expr("toxic + clean") * expected_rate
        return (
            2
            * F.col(observed_col)
            * F.log(F.greatest(observed_col, F.lit(1)) / expected)
        )

    top_features = (
        examples.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= MIN_TOXIC_EXAMPLES)
        .filter(
            F.col("toxic") * (1 - toxic_rate)
            >= F.col("clean") * toxic_rate * MIN_ODDS_RATIO
        )
        .select(
            "feature",
            (
                g_test_term("toxic", toxic_rate) + g_test_term("clean", 1 - toxic_rate)
            ).alias("lean"),
        )
        .filter(F.col("lean") >= MIN_ASSOCIATION)
        .orderBy(F.desc("lean"), "feature")
        .take(max_features)
    )
    return np.sort(np.array([row.feature for row in top_features], np.int64))


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.cast(pa.binary()).dictionary_encode()
    digests = (
        xxhash.xxh64_intdigest(value, seed) for value in encoded.dictionary.to_pylist()
    )
    return np.fromiter(digests, np.uint64, len(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]


def _extract_feature_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's hash and starting word position, and each word's text index."""
    data, offsets = get_string_buffers(texts)
    normalized = to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).cast(pa.string())
    vocab, word_ids, text_indices = split_words(normalized)
    vocab = pc.utf8_lower(vocab)
    word_hashes = _hash_strings(vocab, seed=0)[word_ids]
    stem_hashes = _hash_strings(
        pc.utf8_slice_codeunits(vocab, 0, STEM_LETTERS), seed=1
    )[word_ids]
    positions = np.arange(len(text_indices))
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    bigram_hashes = (
        word_hashes[bigram_starts] * _PAIR_MULTIPLIER + word_hashes[bigram_starts + 1]
    )
    hashes = np.concatenate([word_hashes, stem_hashes, bigram_hashes]).view(np.int64)
    return hashes, np.concatenate([positions, positions, bigram_starts]), text_indices


class _FeatureMatches:
    """Occurrences of a model's `features` in a batch of texts."""

    def __init__(self, texts: pa.Array, features: np.ndarray):
        hashes, positions, text_indices = _extract_feature_occurrences(texts)
        columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        self._places = positions[columns >= 0]
        self._columns = columns[columns >= 0]
        self._lengths = np.bincount(text_indices, minlength=len(texts))
        self._width = len(features)

    def by_text(self) -> SparseMatrix:
        return self._rows(self._lengths)

    def by_passage(self) -> tuple[SparseMatrix, np.ndarray]:
        """Return a feature matrix with one row per passage, and each passage's text index.

        Each text is split evenly into passages of at most `PASSAGE_WORDS` words.
        """
        passage_counts = -(-self._lengths // PASSAGE_WORDS)
        text_indices = sizes_to_parent_indices(passage_counts)
        passage_indices = (
            np.arange(len(text_indices))
            - sizes_to_offsets(passage_counts)[text_indices]
        )
        return (
            self._rows(
                (self._lengths[text_indices] + passage_indices)
                // passage_counts[text_indices]
            ),
            text_indices,
        )

    def _rows(self, lengths: np.ndarray) -> SparseMatrix:
        """Split the words into consecutive segments of `lengths`, with one feature row for each."""
        segment_ids = sizes_to_parent_indices(lengths)[self._places]
        num_columns = max(self._width, 1)
        flat_indices, counts = np.unique(
            segment_ids * num_columns + self._columns, return_counts=True
        )
        rows, columns = np.divmod(flat_indices, num_columns)
        normalized_counts = counts / np.sqrt(lengths[rows] + LENGTH_PADDING)
        values = SATURATION * np.tanh(normalized_counts / SATURATION)
        return SparseMatrix(len(lengths), self._width, rows, columns, values)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in the toxic and clean examples of each batch."""
    for batch in split_text_batches(batches):
        hashes, positions, text_indices = _extract_feature_occurrences(batch["text"])
        features, feature_indices = np.unique(hashes, return_inverse=True)
        flat_indices, _ = np.unique(
            feature_indices * len(batch) + text_indices[positions], return_counts=True
        )
        feature_indices, text_indices = np.divmod(flat_indices, len(batch))
        is_toxic = (batch["grade"].to_numpy() > 0)[text_indices]
        toxic_counts, clean_counts = (
            np.bincount(feature_indices[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "clean": clean_counts}
        )


def _vectorize_examples(
    features: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        feature_matrix = _FeatureMatches(batch["text"], features).by_text()
        offsets = np.searchsorted(feature_matrix.rows, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "grade": batch["grade"],
                "columns": to_list_array(
                    feature_matrix.columns.astype(np.int32), offsets
                ),
                "values": to_list_array(
                    feature_matrix.values.astype(np.float32), offsets
                ),
            }
        )
