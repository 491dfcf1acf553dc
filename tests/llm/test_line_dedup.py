"""Test line deduplication and edit distance against brute-force pairwise comparison."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import line_dedup
from ordermill.llm.buckets import replicate_to_tiles
from ordermill.llm.edit_distance import within_edits
from ordermill.llm.line_dedup import dedup_lines, build_line_dedup_report, probe_buckets
from tests.llm.corpus import (
    MANY_PARTITIONS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
)
from tests.support import create_dataframe, rows, settings


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def _add_typos(rng: random.Random, line: str, edits: int) -> str:
    """Apply up to `edits` random character insertions, deletions or substitutions."""
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *"abé😀"]) + line[pos + rng.randint(0, 1) :]
    return line


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_levenshtein(spark, edits):
    rng = random.Random(edits)
    short_lines = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("ab", repeat=length)
    ]
    long_lines = [
        "".join(rng.choices("ab😀", k=rng.randint(1, 90))) for _ in range(400)
    ]
    pairs = [*itertools.product(short_lines, short_lines)]
    pairs += [
        (line, _add_typos(rng, line, rng.randint(0, edits + 3))) for line in long_lines
    ]
    is_match = within_edits(F.col("a"), F.col("b"), edits)
    for a, b, actual in (
        create_dataframe(spark, "a string, b string", pairs)
        .select("*", is_match)
        .collect()
    ):
        assert actual == (_edit_distance(a, b) <= edits), (a, b)


@pytest.mark.parametrize("edits", [0, 1, 2, 3, 5])
def test_probes_find_near_duplicates_within_and_across_length_classes(spark, edits):
    rng = random.Random(edits)
    lengths = [*range(2 * edits + 1, 300), *range(1020, 1030)] * 12
    lines = ["".join(rng.choices("cdefghijklmnö😎", k=length)) for length in lengths]
    pairs = [
        tuple(sorted((line, _add_typos(rng, line, edits)), key=len)) for line in lines
    ]
    segment_buckets = F.slice(probe_buckets(F.col("shorter"), edits), 1, edits + 1)
    shares_bucket = F.arrays_overlap(
        segment_buckets, probe_buckets(F.col("longer"), edits)
    )
    result_df = (
        create_dataframe(spark, "shorter string, longer string", pairs)
        .select(shares_bucket)
        .distinct()
    )
    assert rows(result_df) == [(True,)]


@pytest.mark.parametrize(
    "edits, crowded, tile_part", [(1, 1000, 1000), (2, 3, 4), (3, 16, 512)]
)
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    spark, monkeypatch, edits, crowded, tile_part
):
    monkeypatch.setattr(line_dedup, "CROWDED_BUCKET", crowded)
    monkeypatch.setattr(line_dedup, "TILE_PART", tile_part)
    rng, min_length = random.Random(edits), 8
    originals = ["".join(rng.choices("abé", k=rng.randint(6, 24))) for _ in range(40)]
    originals += originals[:1] * 20
    lines = [
        _add_typos(rng, rng.choice(originals), rng.randint(0, edits + 2))
        for _ in range(300)
    ]

    def is_duplicate(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= edits
        )
        return line == other or (comparable and _edit_distance(line, other) <= edits)

    keep_mask = [
        not any(is_duplicate(line, other) for other in lines[:i])
        for i, line in enumerate(lines)
    ]
    records, expected = [], []
    for start in range(0, len(lines), 5):
        retained_lines = list(
            itertools.compress(lines[start : start + 5], keep_mask[start:])
        )
        records.append((start, "\n".join(lines[start : start + 5])))
        expected.append((start, "\n".join(retained_lines), 5, 5 - len(retained_lines)))
    with settings(spark, MANY_PARTITIONS):
        assert (
            rows(
                build_line_dedup_report(
                    make_documents(spark, records[::-1]), edits, min_length
                )
            )
            == expected
        )


def test_handles_edge_case_rows_blank_lines_and_long_lines(spark):
    long_line = generate_text(0, 30_000)
    extra_records = [(8, f"One\n\n \nnew\n?{long_line}!\nnew\n"), (9, "with two lines")]
    expected = [*EDGE_CASE_ROWS, (8, "\n \nnew\n"), (9, "")]
    result_df = dedup_lines(make_documents(spark, [*EDGE_CASE_ROWS, *extra_records]))
    assert result_df.columns == make_documents(spark, []).columns
    assert rows(result_df) == rows(make_documents(spark, expected))


def test_empty_input_returns_empty_report(spark):
    assert build_line_dedup_report(make_documents(spark, [])).collect() == []


def test_tiles_are_bounded_and_cover_all_pairs_in_each_bucket(spark):
    bucketed_df = spark.range(330).selectExpr(
        "id", "IF(id < 300, -1, id DIV 3) AS bucket"
    )
    tiled_df = replicate_to_tiles(bucketed_df, "id", 30)
    tiles = tiled_df.groupBy("bucket", "tile").agg(F.collect_list("id")).collect()
    pairs = {
        pair for *_, ids in tiles for pair in itertools.combinations(sorted(ids), 2)
    }
    assert len(pairs) == 300 * 299 // 2 + 10 * 3
    assert max(len(ids) for *_, ids in tiles) < 90
