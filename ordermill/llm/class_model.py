"""Score documents with a class-based bigram model, following Brown et al. (1992).

P(word | previous word) = P(class | previous class) * P(word | class). Texts are lowercased (ASCII
only) and tokenized into words followed by one end token.

Every word has its own count, and so its own emission probability. The full vocabulary stays in a
DataFrame: only a bounded lexicon of frequent words is shipped with the tasks, and the rest are
joined, so that no frequent word is ever a shuffle key. Every word that occurs at least
`MIN_CLUSTERED_COUNT` times is its own clustering unit, whether it is in the lexicon or joined.
Rarer words have too few contexts for that and are grouped into units by suffix, which also assigns
a class to unseen words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_string_buffers,
    split_words,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.packed_numbers import pack_numbers, unpack_numbers
from ordermill.llm.word_classes import (
    CONTEXT_SCHEMA,
    END_TOKEN,
    get_num_blocks,
    build_context_batch,
    exchange_clustering,
    merge_contexts,
)
from ordermill.sources.shared import Stage, passing_stages, stage

# A short word is frequent if it accounts for one in this many tokens, which caps the lexicon size.
MAX_FREQUENT_WORDS = 1 << 20
MAX_FREQUENT_WORD_BYTES = 32
MIN_CLUSTERED_COUNT = 10
SUFFIX_BYTES = 3
SUFFIX_BUCKETS = 1021
# Absolute discounting: this much of each seen word's count is redistributed to the unseen words of
# its class, whose number is assumed from the ratio below. An unseen word is then half as likely as
# a word seen once.
DISCOUNT = 0.5
UNSEEN_TO_SEEN_RATIO = 2

# An integer-encoded slice of texts, plus its distinct words that are missing from the lexicon.
_ENCODED_SCHEMA = "doc_ids array<long>, coded binary, joined array<string>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double"
)


@dataclass(frozen=True)
class Lexicon:
    """Frequent `words` by descending `counts`. The first `clustered` each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def units(self) -> int:
        """The number of units in the lexicon. Unit ids for joined words start at this value."""
        return 1 + SUFFIX_BUCKETS + self.clustered

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count, or its suffix unit and 0 if not in the lexicon."""
        data, offsets = get_string_buffers(words)
        suffix = np.zeros(len(words), np.int64)
        for i in range(1, SUFFIX_BYTES + 1):
            suffix = suffix * 256 + data[np.maximum(offsets[1:] - i, offsets[:-1])]
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        unit_ids = np.where(
            rank < self.clustered, SUFFIX_BUCKETS + rank, suffix % SUFFIX_BUCKETS
        )
        return 1 + unit_ids, np.append(self.counts, 0)[rank]


@dataclass(frozen=True)
class ClassCounts:
    """Unit-to-class assignments, class bigram counts and distinct token counts per class."""

    assigned: np.ndarray
    bigrams: np.ndarray
    distinct: np.ndarray

    @property
    def tokens(self) -> np.ndarray:
        return self.bigrams.sum(axis=0)

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), smoothed towards the class priors."""
        num_classes = len(self.bigrams)
        priors = (self.tokens + 1) / (self.tokens.sum() + num_classes)
        return (self.bigrams + num_classes * priors) / (
            self.tokens[:, None] + num_classes
        )

    @property
    def unseen(self) -> np.ndarray:
        """The assumed number of unseen words in each class."""
        return UNSEEN_TO_SEEN_RATIO * self.distinct + 1

    def unseen_counts(self) -> np.ndarray:
        """Return the pseudocount of an unseen word, out of its class's token count plus one."""
        return (DISCOUNT * self.distinct + 1) / self.unseen


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` has the `count` of every `word` in the training texts.

    Its `unit` column is null, except for individually clustered words outside the lexicon.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: ClassCounts


@dataclass(frozen=True)
class _EncodedSlice:
    """Dictionary-encoded texts of `lengths` words. `numbers` indexes into `units` and `counts`."""

    doc_ids: pa.Array
    lengths: np.ndarray
    numbers: np.ndarray
    units: np.ndarray
    counts: np.ndarray


def train_class_model(
    documents: DataFrame, classes: int = 64, max_sweeps: int = 8
) -> ClassModel:
    """Count the words and bigrams in all documents, and cluster the words into `classes`.

    Duplicate rows are counted each time, and null text is treated as empty. With no input rows,
    all classes are equally likely and all words are unseen.
    """
    if classes < 2:
        raise ValueError(
            "There must be a class for the end token, and at least one for words."
        )
    partial_counts = (
        select_id_and_text(documents)
        .select("text")
        .mapInArrow(_count_words, "word string, count long")
    )
    with passing_stages(documents.sparkSession) as step:
        word_counts = step(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        total_words = word_counts.agg(F.sum("count")).first()[0] or 0
        lexicon = _build_lexicon(word_counts, total_words)
        vocabulary, num_units = _assign_unit_ids(
            word_counts, total_words, lexicon.units, step
        )
        slices = _join_slices_with_vocabulary(
            documents, vocabulary.filter("unit IS NOT NULL"), lexicon, step
        )
        partial_counts = slices.mapInArrow(
            partial(_count_bigrams, get_num_blocks(total_words)), CONTEXT_SCHEMA
        )
        contexts = step(merge_contexts(partial_counts))
        assignments, bigrams = exchange_clustering(
            contexts, num_units, classes, max_sweeps
        )

    distinct_counts = np.zeros(classes, np.int64)
    distinct_counts[END_TOKEN] = bigrams[END_TOKEN].any()
    for class_id, size in (
        _assign_word_classes(vocabulary, lexicon, assignments)
        .groupBy("class")
        .count()
        .collect()
    ):
        distinct_counts[class_id] = size
    return ClassModel(
        vocabulary, lexicon, ClassCounts(assignments, bigrams, distinct_counts)
    )


def get_word_classes(model: ClassModel) -> DataFrame:
    """Return every training `word` with its `count` and `class`."""
    return _assign_word_classes(model.vocabulary, model.lexicon, model.classes.assigned)


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return one row of scores per input row, including rows with null or duplicate ids.

    * `n_tokens`: the token count, of which `n_known` occur among the model's `train_tokens`
    * `score`: the text's log10 probability, with the corresponding per-token `perplexity`
    * `base_score`: the baseline log10 probability under a unigram model with add-one smoothing

    Null text is treated as empty and scored on its end token alone.
    """
    train_tokens = int(model.classes.tokens.sum())
    vocab_size = int(model.classes.distinct.sum())
    slices = _join_slices_with_vocabulary(
        documents, model.vocabulary, model.lexicon, stage
    )
    return slices.mapInArrow(
        partial(_score_slices, model.classes), _SCORE_SCHEMA
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"{train_tokens}L AS train_tokens",
        f"log_counts - n_tokens * log10({train_tokens + vocab_size + 1}L) AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    distinct_words, word_indices, text_indices = split_words(
        pc.ascii_lower(batch["text"])
    )
    return distinct_words.cast(pa.string()), word_indices, text_indices


def _build_bigrams(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append `END_TOKEN` to each text and return the (previous token, current token) arrays."""
    tokens = np.insert(symbols, np.cumsum(lengths), END_TOKEN)
    return np.roll(tokens, 1), tokens


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        distinct_words, word_indices, _ = _tokenize_batch(batch)
        yield pa.record_batch(
            {"word": distinct_words, "count": np.bincount(word_indices)}
        )


def _is_frequent(total_words: int) -> Column:
    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    return is_short & (F.col("count") > total_words // MAX_FREQUENT_WORDS)


def _build_lexicon(word_counts: DataFrame, total_words: int) -> Lexicon:
    frequent_words = word_counts.filter(_is_frequent(total_words)).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = frequent_words["count"].to_numpy()
    num_clustered = int((counts >= MIN_CLUSTERED_COUNT).sum())
    return Lexicon(frequent_words["word"].combine_chunks(), counts, num_clustered)


def _assign_unit_ids(
    word_counts: DataFrame, total_words: int, next_id: int, step: Stage
) -> tuple[DataFrame, int]:
    """Assign unit ids in word order from `next_id`. Return the vocabulary and the next free id."""
    needs_unit = ~_is_frequent(total_words) & (F.col("count") >= MIN_CLUSTERED_COUNT)
    sorted_words = word_counts.filter(needs_unit).orderBy("word")
    position_columns = {
        "part": F.spark_partition_id(),
        "at": F.monotonically_increasing_id(),
    }
    indexed_words = step(sorted_words.withColumns(position_columns))
    partition_stats = (
        indexed_words.groupBy("part").agg(F.min("at"), F.count("*")).collect()
    )
    id_offsets = []
    for partition_id, start, size in sorted(partition_stats):
        id_offsets += [F.lit(partition_id), F.lit(next_id - start).cast("long")]
        next_id += size
    unit_id = F.col("at") + (
        F.create_map(*id_offsets)[F.col("part")] if id_offsets else 0
    )
    assigned_words = indexed_words.select(
        "word", "count", unit_id.cast("int").alias("unit")
    )
    unassigned_words = word_counts.filter(~needs_unit)
    return (
        stage(assigned_words.unionByName(unassigned_words, allowMissingColumns=True)),
        next_id,
    )


def _join_slices_with_vocabulary(
    documents: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, step: Stage
) -> DataFrame:
    """Return one row per text slice, with `vocabulary` matches for non-lexicon words in `found`."""
    encoded = select_id_and_text(documents).mapInArrow(
        partial(_encode_slices, lexicon), _ENCODED_SCHEMA
    )
    # Materialize the slices so that their ids stay stable across task retries.
    slices = step(encoded.withColumn("slice", F.monotonically_increasing_id()))
    # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
    lookup_words = slices.selectExpr("slice", "posexplode(joined) AS (at, word)").hint(
        "merge"
    )
    matches = (
        lookup_words.join(vocabulary, "word")
        .groupBy("slice")
        .agg(F.collect_list(F.struct("at", "count", "unit")).alias("found"))
    )
    return slices.drop("joined").join(matches, "slice", "left")


def _encode_slices(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        distinct_words, word_indices, text_indices = _tokenize_batch(batch)
        unit_ids, counts = lexicon.look_up(distinct_words)
        lengths = np.bincount(text_indices, minlength=len(batch))
        lookup_words = distinct_words.filter(counts == 0)
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"], np.array([0, len(batch)])),
                "coded": [pack_numbers(lengths, word_indices, unit_ids, counts)],
                "joined": to_list_array(lookup_words, np.array([0, len(lookup_words)])),
            }
        )


def _read_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[_EncodedSlice]:
    for batch in batches:
        for doc_ids, encoded, matches in zip(
            batch["doc_ids"], batch["coded"], batch["found"]
        ):
            lengths, word_indices, unit_ids, counts = unpack_numbers(encoded.as_py())
            if matches.is_valid:
                positions, joined_counts, joined_ids = matches.values.flatten()
                indices = np.flatnonzero(counts == 0)[positions.to_numpy()]
                (
                    counts[indices],
                    unit_ids[indices],
                ) = joined_counts.to_numpy(), _coalesce_unit_ids(
                    joined_ids, unit_ids[indices]
                )
            yield _EncodedSlice(doc_ids.values, lengths, word_indices, unit_ids, counts)


def _coalesce_unit_ids(joined: pa.Array, fallback_ids: np.ndarray) -> np.ndarray:
    return pc.coalesce(
        joined.cast(pa.int64()), pa.array(fallback_ids, pa.int64())
    ).to_numpy()


def _count_bigrams(
    blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for text_slice in _read_slices(batches):
        yield build_context_batch(
            *_build_bigrams(text_slice.units[text_slice.numbers], text_slice.lengths),
            blocks,
        )


def _assign_word_classes(
    vocabulary: DataFrame, lexicon: Lexicon, assignments: np.ndarray
) -> DataFrame:
    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_ids = _coalesce_unit_ids(
                batch["unit"], lexicon.look_up(batch["word"])[0]
            )
            class_ids = pa.array(assignments[unit_ids], pa.int32())
            yield batch.drop_columns("unit").append_column("class", class_ids)

    return vocabulary.mapInArrow(classify, "word string, count long, class int")


def _score_slices(
    classes: ClassCounts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    log_transitions = np.log10(classes.transitions())
    log_unseen = np.log10(classes.unseen_counts())
    log_class_sizes = np.log10(classes.tokens + 1)
    end_count = classes.tokens[END_TOKEN]
    for text_slice in _read_slices(batches):
        class_ids, is_seen = classes.assigned[text_slice.units], text_slice.counts > 0
        log_seen = np.log10(np.maximum(text_slice.counts, 1) - DISCOUNT)
        log_emissions = (
            np.where(is_seen, log_seen, log_unseen[class_ids])
            - log_class_sizes[class_ids]
        )
        text_indices = sizes_to_parent_indices(text_slice.lengths)
        emission_scores, log_counts, known_counts = (
            np.bincount(
                text_indices, word_values[text_slice.numbers], len(text_slice.lengths)
            )
            for word_values in (log_emissions, np.log10(text_slice.counts + 1), is_seen)
        )
        transition_scores = log_transitions[
            _build_bigrams(class_ids[text_slice.numbers], text_slice.lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": text_slice.doc_ids,
                "n_tokens": text_slice.lengths + 1,
                "n_known": known_counts.astype(np.int64) + (end_count > 0),
                "log_counts": log_counts + np.log10(end_count + 1),
                "score": emission_scores
                + np.add.reduceat(
                    transition_scores, sizes_to_offsets(text_slice.lengths + 1)[:-1]
                ),
            }
        )
