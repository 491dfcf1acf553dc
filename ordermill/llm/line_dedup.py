"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Near duplicates are found with a partition-based edit distance join, following Li, Deng, Wang and
Feng, "Pass-Join" (2011). If a line is split into k + 1 segments, any line within k edits contains
one of those segments unchanged at almost the same position. Segments are indexed by length class,
and each line probes only the classes that could contain a match. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.buckets import replicate_to_tiles, drop_singleton_buckets
from ordermill.llm.corpus import (
    document_key,
    has_word,
    bind_once,
    index_range,
    restore_columns,
    stash_columns,
    select_id_and_text,
    with_computed_columns,
)
from ordermill.llm.edit_distance import within_edits
from ordermill.operators.joins import find_hot_keys, lookup_join
from ordermill.sources.shared import Stage, passing_stages, stage

# Performance tuning only: these affect how work is distributed, not which lines are removed.
CROWDED_BUCKET = 16
TILE_PART = 512
LENGTH_CLASS_BITS = 5


def dedup_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Remove duplicate lines from `text`, preserving all other columns.

    Lines are split on line feeds and ordered by `doc_id`, then by position in the text. A line is
    removed if it equals an earlier line, or if both have at least `min_length` characters and
    differ by at most `max_edits` insertions, deletions or substitutions. This applies even if the
    earlier line is also removed. Lines that contain no words are always kept.

    No rows are dropped, even if their text becomes empty. Null text stays null. Null ids sort
    first, and texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and all get the same result.
    """
    return restore_columns(
        _with_deduplicated_text(documents, max_edits, min_length),
        documents,
        text=F.col("text"),
    )


def build_line_dedup_report(
    documents: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Return `doc_id`, `text` as in `dedup_lines`, the original `n_lines`, and `n_removed`."""
    return _with_deduplicated_text(documents, max_edits, min_length).selectExpr(
        "document.doc_id",
        "text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(lines) - size(kept), 0)) AS n_removed",
    )


def _with_deduplicated_text(
    documents: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and below min_length.")
    with passing_stages(documents.sparkSession) as step:
        meets_min_length = F.substring("line", min_length, 1) != ""
        probes = F.when(meets_min_length, probe_buckets(F.col("line"), max_edits))
        lines = step(_get_distinct_lines(documents).withColumn("probes", probes))
        near_duplicates = _find_near_duplicate_lines(lines, max_edits, step)
        first_occurrences = stage(
            lines.join(near_duplicates, "line_id", "left_anti")
            .groupBy(F.col("place.document").alias("document"))
            .agg(F.collect_list("place.number").alias("originals"))
        )
    keyed_documents = stash_columns(documents, document=document_key())
    split_documents = with_computed_columns(
        keyed_documents.join(first_occurrences, "document", "left"),
        lines=F.split(keyed_documents.columns[documents.columns.index("text")], "\n"),
    )
    blank_indices = F.filter(
        index_range(F.size("lines")), lambda i: ~has_word(F.get("lines", i))
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce("originals", F.array()), blank_indices)
    )
    text = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    return with_computed_columns(split_documents, kept=retained_indices).withColumn(
        "text", F.when(F.isnotnull("lines"), text)
    )


def _get_distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct `line` with its first position (`place`) and a `line_id`.

    The `line_id` is only stable once the result is materialized.
    """
    numbered_lines = (
        select_id_and_text(documents)
        .select(document_key().alias("document"), "text")
        .select("document", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    )
    return (
        numbered_lines.filter(has_word(F.col("line")))
        .groupBy("line")
        .agg(F.min(F.struct("document", "number")).alias("place"))
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _find_near_duplicate_lines(lines: DataFrame, edits: int, step: Stage) -> DataFrame:
    """Return the `line_id` of each line within edit distance `edits` of an earlier line.

    A single match is enough, so a semi-join short-circuits and avoids materializing the pairs.
    """
    matches = drop_singleton_buckets(
        step(_find_candidate_matches(lines, edits)), "line_id"
    )
    buckets_by_line = matches.groupBy("line_id").agg(
        F.collect_list(F.struct("bucket", "bucket_size")).alias("buckets")
    )
    candidates = step(
        _split_skewed_buckets(lines.join(buckets_by_line, "line_id"), edits)
    )
    tiles = replicate_to_tiles(candidates, "line_id", TILE_PART)
    other_tiles = tiles.toDF(*(f"other_{column}" for column in tiles.columns))
    is_earlier_in_tile = F.expr(
        "bucket = other_bucket AND tile = other_tile AND other_place < place"
    )
    passes_parity_filter = F.expr("bit_count(parities ^ other_parities)") <= 2 * edits
    is_near_duplicate = within_edits(F.col("line"), F.col("other_line"), edits)
    return tiles.join(
        other_tiles,
        is_earlier_in_tile & passes_parity_filter & is_near_duplicate,
        "left_semi",
    ).select("line_id")


def probe_buckets(line: Column, edits: int) -> Column:
    """Return the buckets to probe to find all of a line's near duplicates of equal or shorter length.

    A bucket is a hash of a length class, a segment index and a substring. The first `edits` + 1
    buckets are the line's own segments, which serve as its index keys.

    At least one unchanged segment has no more edits on either side than there are segments on that
    side. Segments are therefore anchored to the nearer end of the line, and the shift to search is
    bounded by the number of segments on that side.
    """
    windows = [
        (segment, shift)
        for shift in sorted(range(-edits, edits + 1), key=abs)
        for segment in range(abs(shift), edits + 1 - abs(shift))
    ]

    def build_buckets(utf32_line: Column) -> Column:
        line_length = F.shiftright(F.length(utf32_line), 2)

        def hash_segment(length_class: Column, segment: int, shift: int) -> Column:
            width = (length_class / (edits + 1)).cast("int")
            from_start = 2 * segment <= edits
            start = (
                width * segment
                if from_start
                else line_length - width * (edits + 1 - segment)
            )
            substring = F.substring(utf32_line, 4 * start + (4 * shift + 1), 4 * width)
            return F.xxhash64(length_class, F.lit(segment), substring)

        def build_class_buckets(length_class: Column) -> Column:
            return F.array(*(hash_segment(length_class, *window) for window in windows))

        length_classes = F.array_distinct(
            F.transform(F.sequence(line_length, line_length - edits), _length_class)
        )
        return F.flatten(F.transform(length_classes, build_class_buckets))

    # UTF-32 is fixed-width, so taking a substring doesn't scan the preceding characters.
    return bind_once(F.encode(line, "UTF-32"), build_buckets)


def _length_class(length: Column) -> Column:
    """Round a length down to its leading bits, so near duplicates usually share a segmentation."""
    dropped_bits = F.greatest(
        F.log2(length).cast("int") - (LENGTH_CLASS_BITS - 1), F.lit(0)
    )
    return length.bitwiseAND(F.call_function("shiftleft", F.lit(-1), dropped_bits))


def _find_candidate_matches(lines: DataFrame, edits: int) -> DataFrame:
    """Return `bucket` and `line_id` for both sides when a probe matches another line's segment."""
    segment_index = (
        lines.select(
            "line_id", F.explode(F.slice("probes", 1, edits + 1)).alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.min("line_id").alias("lowest"), F.max("line_id").alias("highest"))
    )
    probes = lines.select("line_id", F.explode("probes").alias("bucket"))
    hot_keys = find_hot_keys(probes, "bucket")
    matches = lookup_join(
        probes, segment_index, "bucket", "inner", spread_by=["line_id"], hot=hot_keys
    )
    # Lines also probe their own segments, so an indexed line only needs adding explicitly when
    # it is the only one indexed in its bucket.
    return (
        matches.filter("line_id != lowest OR line_id != highest")
        .selectExpr("bucket", "explode(array(line_id, lowest)) AS line_id")
        .distinct()
    )


def _split_skewed_buckets(lines: DataFrame, edits: int) -> DataFrame:
    """Explode each line's `buckets`, splitting skewed buckets without separating near duplicates.

    Lines generated from the same template all share a segment, which causes skew. To split them,
    the alphabet is partitioned into 2 * edits + 1 groups. An edit affects at most two groups, so
    near duplicates have an identical character subsequence for at least one group.
    """
    num_groups = 2 * edits + 1

    def is_skewed(entry: Column) -> Column:
        return entry.bucket_size > CROWDED_BUCKET

    def hash_subsequences(codes: Column) -> Column:
        return F.transform(
            index_range(F.lit(num_groups)),
            lambda group: F.xxhash64(
                group, F.filter(codes, lambda code: code % num_groups == group)
            ),
        )

    def split_bucket(entry: Column) -> Column:
        sub_buckets = F.transform(
            "strands", lambda group_hash: F.xxhash64(entry.bucket, group_hash)
        )
        return F.when(is_skewed(entry), sub_buckets).otherwise(F.array(entry.bucket))

    codes = F.transform(F.split("line", ""), lambda character: F.ascii(character))
    lines_with_signatures = with_computed_columns(
        with_computed_columns(lines, codes=codes),
        strands=F.when(
            F.exists("buckets", is_skewed), hash_subsequences(F.col("codes"))
        ),
        parities=_parity_signature(F.col("codes")),
    )
    bucket = F.explode(F.flatten(F.transform("buckets", split_bucket))).alias("bucket")
    return lines_with_signatures.select("line_id", "place", "line", "parities", bucket)


def _parity_signature(codes: Column) -> Column:
    """Return a bitmask of count parities for 64 character groups. An edit flips at most two bits."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        codes,
        one - 1,
        lambda acc, code: acc.bitwiseXOR(F.call_function("shiftleft", one, code)),
    )
