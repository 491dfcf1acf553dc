"""Filter documents by heuristic quality rules and by similarity to trusted text.

Unigrams and bigrams are hashed into buckets, with one multinomial over the buckets for a trusted
target and one for the raw corpus, following Xie et al., "Data selection for language models via
importance resampling" (2023). A document's score is its log-likelihood ratio per n-gram. A score
threshold is used instead of resampling. All per-document processing runs in Spark SQL.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import (
    has_word,
    index_range,
    restore_columns,
    stash_columns,
    select_id_and_text,
    text_or_empty,
    with_computed_columns,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Log ratios are stored as integer multiples of this many nats, so that their sums are exact.
RATIO_UNIT = 1e-4
# Drop a document if its average n-gram is over 5% less likely in the target than in the corpus.
MIN_SCORE = math.log(0.95)
# MIN_SCORE applies once trusted text is this share of the target. Below it, scores are closer to 0.
SUFFICIENT_TRUSTED_SHARE = 0.2


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log(target probability / corpus probability), in units of `RATIO_UNIT`.

    The target is a mixture of trusted text, weighted by `trusted_share`, and the corpus.
    """

    log_ratios: tuple[int, ...]
    trusted_share: float = 1.0

    @property
    def min_score(self) -> float:
        """`MIN_SCORE`, scaled towards 0 when there is little trusted text.

        Scores shrink with the trusted share, but their sampling noise only with its square root.
        The threshold scales with the noise, so good text isn't dropped just because a small
        trusted sample doesn't cover it.
        """
        return MIN_SCORE * math.sqrt(
            min(self.trusted_share / SUFFICIENT_TRUSTED_SHARE, 1)
        )

    def score(self, hashes: Column) -> Column:
        """Return the mean n-gram log ratio in nats for an array of word hashes, or 0 if empty."""
        # One string is sent to the JVM much faster than a list, and is constant-folded there.
        ratio_table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<int>"
        )

        def lookup_ratio(ngram: Column) -> Column:
            return ratio_table[F.pmod(ngram, F.lit(len(self.log_ratios)))]

        def add_ngram_ratios(acc: Column, i: Column) -> Column:
            return acc + (
                lookup_ratio(hashes[i])
                + lookup_ratio(_bigram_hash(hashes[i], hashes[i + 1]))
            )

        last_word_ratio = F.coalesce(
            lookup_ratio(F.try_element_at(hashes, F.lit(-1))), F.lit(0)
        ).cast("long")
        total = F.aggregate(
            index_range(F.size(hashes) - 1), last_word_ratio, add_ngram_ratios
        )
        return total * RATIO_UNIT / F.greatest(2 * F.size(hashes) - 1, F.lit(1))


def fit_ratio_model(
    corpus: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 16.0,
) -> RatioModel:
    """Fit the model on the n-gram counts of both tables. Only one row per bucket is collected.

    The target is smoothed towards the corpus, with `smoothing` pseudo-counts per bucket. A small
    trusted set gives conservative ratios, and an empty one gives ratios of 0, which reject nothing.
    """
    corpus_counts, target_counts = (
        _count_ngram_buckets(documents, buckets) for documents in (corpus, trusted)
    )
    corpus_total = sum(corpus_counts) + buckets
    prior_weight = smoothing * buckets
    target_total = sum(target_counts) + prior_weight

    def log_ratio(corpus_count: int, target_count: int) -> int:
        corpus_prob = (corpus_count + 1) / corpus_total
        target_prob = (target_count + prior_weight * corpus_prob) / target_total
        return round(math.log(target_prob / corpus_prob) / RATIO_UNIT)

    return RatioModel(
        tuple(map(log_ratio, corpus_counts, target_counts)),
        sum(target_counts) / target_total,
    )


def build_quality_report(
    documents: DataFrame, model: RatioModel, min_score: float | None = None
) -> DataFrame:
    """Compute quality metrics for every input row, regardless of its id, without a shuffle.

    * `n_words` and `word_chars`: the number of words and their total length in characters
    * `n_symbols`: the number of characters that match `SYMBOL_PATTERN`
    * `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line
    * `n_repeat_words`: the number of words covered by a trigram that repeats within the text
    * `base_failed`: whether the text has fewer than `MIN_WORDS` words or too many repeated words
    * `kept`: whether the base rules pass and `score` is at least `min_score`, which defaults to
      the model's threshold

    Null text is treated as empty: its counts and score are 0, and it fails the length check.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), has_word)
    scored = with_computed_columns(
        _apply_quality_rules(select_id_and_text(documents), model, min_score),
        lines=lines,
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    count_columns = (count.cast("long").alias(name) for name, count in counts.items())
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def drop_low_quality(
    documents: DataFrame, model: RatioModel, min_score: float | None = None
) -> DataFrame:
    """Return the rows that `build_quality_report` marks as `kept`, with all their columns."""
    scored = _apply_quality_rules(
        stash_columns(documents, text=text_or_empty()), model, min_score
    )
    return restore_columns(scored.filter("kept"), documents)


def _apply_quality_rules(
    df: DataFrame, model: RatioModel, min_score: float | None
) -> DataFrame:
    min_score = model.min_score if min_score is None else min_score
    tokenized = with_computed_columns(df, words=words(F.col("text")))
    hashed = with_computed_columns(
        tokenized, hashes=F.transform("words", lambda word: F.xxhash64(word))
    )
    keyed = with_computed_columns(hashed, keys=_sorted_window_keys(F.col("hashes")))
    windows = _sorted_windows(F.col("words"), _duplicate_hash_positions(F.col("keys")))
    with_metrics = with_computed_columns(
        with_computed_columns(keyed, windows=windows),
        n_repeat_words=_count_repeated_words(F.col("windows")),
        score=model.score(F.col("hashes")),
    )
    base_failed = (F.size("words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100.0 > F.size("words") * float(MAX_REPEAT_PERCENT)
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def _window_at(items: Column, start: Column) -> list[Column]:
    return [
        items[start],
        *(items[start + offset] for offset in range(1, REPEAT_WINDOW)),
    ]


def _sorted_window_keys(hashes: Column) -> Column:
    """Return sorted keys that pack each window's hash (high 32 bits) and position (low 32 bits).

    Integers sort much faster than strings, so only the few windows with matching hashes need a
    string sort afterwards.
    """

    def pack_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*_window_at(hashes, start)), 32).bitwiseOR(start)

    return F.sort_array(
        F.transform(index_range(F.size(hashes) - REPEAT_WINDOW + 1), pack_key)
    )


def _duplicate_hash_positions(keys: Column) -> Column:
    def has_duplicate_hash(key: Column, i: Column) -> Column:
        prev_diff, next_diff = (
            F.shiftright(key.bitwiseXOR(F.get(keys, j)), 32) for j in (i - 1, i + 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    return F.transform(
        F.filter(keys, has_duplicate_hash),
        lambda key: key.bitwiseAND(2**31 - 1).cast("int"),
    )


def _sorted_windows(doc_words: Column, positions: Column) -> Column:
    """Return the windows at `positions` as text, sorted so that duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_window_at(doc_words, start)).alias("run"),
            start.alias("at"),
        )

    return F.sort_array(F.transform(positions, build_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        return (window.run == F.get(windows, i - 1).run) | (
            window.run == F.get(windows, i + 1).run
        )

    def word_positions(window: Column) -> Column:
        return F.sequence(window.at, window.at + REPEAT_WINDOW - 1)

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(windows, is_repeated), word_positions))
        )
    )


def _bigram_hash(word_hash: Column, next_hash: Column) -> Column:
    return F.shiftright(word_hash, 16).bitwiseXOR(F.shiftright(next_hash, 32))


def _count_ngram_buckets(documents: DataFrame, buckets: int) -> list[int]:
    """Count the unigrams and bigrams in each hash bucket. Case and punctuation are significant."""
    # Explode to rows to benefit from codegen; higher-order array functions are interpreted.
    tokenized = with_computed_columns(
        documents.select("text"), words=words(text_or_empty())
    )
    exploded = tokenized.select("words", F.posexplode("words").alias("at", "word"))
    word_hash = F.xxhash64("word")
    next_word = F.get("words", F.col("at") + 1)
    bigram_hash = F.when(
        F.isnotnull(next_word), _bigram_hash(word_hash, F.xxhash64(next_word))
    )
    bucket_ids = (
        F.pmod(ngram, F.lit(buckets)).cast("int") for ngram in (word_hash, bigram_hash)
    )
    ngrams = exploded.select(F.explode(F.array(*bucket_ids)).alias("bucket"))
    counts = dict(ngrams.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]
