"""End-to-end tests for the corpus pipeline and the predefined jobs."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from ordermill.llm import queries
from ordermill.llm.__main__ import main
from ordermill.llm.corpus import read_table
from ordermill.sources.shared import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, reference_token_ids
from tests.support import get_data_dir, create_dataframe, rows


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = get_data_dir("sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    snapshots = [dict(rows(docs_df.select("doc_id", "text")))]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, clean in cleaning_stages:
        docs_df = stage(clean(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        snapshots.append(dict(rows(docs_df.select("doc_id", "text"))))
    raw, non_toxic, high_quality, line_deduped, doc_deduped = snapshots

    labels = read_table(spark, data_dir, "labels").collect()
    toxic_ids = {label.doc_id for label in labels if label.toxic}
    clean = {label.doc_id for label in labels if label.quality and not label.toxic}
    eligible_ids = {doc_id for doc_id in clean if len(raw[doc_id].split()) >= 50}
    assert high_quality.items() < non_toxic.items() < raw.items()
    assert len(toxic_ids & non_toxic.keys()) < 0.2 * len(toxic_ids)
    assert len(eligible_ids & high_quality.keys()) > 0.97 * len(eligible_ids)
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert (
        line_deduped.keys() == high_quality.keys()
        and line_deduped != high_quality
        and len(set(lines)) == len(lines)
    )
    assert doc_deduped.items() < line_deduped.items() and len(
        set(doc_deduped.values())
    ) == len(doc_deduped)
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    token_counts = dict(
        pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(reference_token_ids(text, 2))
        for doc_id, text in doc_deduped.items()
    }


@pytest.mark.parametrize(
    "records, survivors", [([], []), (EDGE_CASE_ROWS * 2, [(-(2**63),)])]
)
def test_pipeline_handles_empty_and_edge_case_tables(
    spark, tmp_path, records, survivors
):
    make_documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_dataframe(spark, "doc_id bigint, quality int, toxic int", [])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        rows(corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct())
        == survivors
    )


def test_cli_reports_stored_token_checksums(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    expected = []
    offset = 0
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = np.array(reference_token_ids(text, 0), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    main(["stored_tokens", data_dir, str(tmp_path / "result")])
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == expected


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark):
    scores = queries.language_model_scores(spark, get_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in scores
    )
    num_train_tokens = sum(row.n_tokens for row in scores if not row.held_out)
    assert {row.train_tokens for row in scores} == {num_train_tokens}
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
