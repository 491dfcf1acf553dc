"""Predefined jobs with production parameters, each run on a full table in a Parquet folder.

The folder contains `documents`, `labels` (0/1 `quality` and `toxic` flags for a subset of the
documents) and `embeddings`. Vocabularies are loaded from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    class_model,
    line_dedup,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    simhash,
    token_planes,
    toxicity,
)
from ordermill.llm.corpus import read_table, filter_by_doc_ids
from ordermill.llm.tokenizer import Vocabulary, resolve_tokenizer_path
from ordermill.sources.shared import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train on the binary labels to predict the grades clean, mild, strong and severe (0 to 3)."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(documents, labels, flag_grades=3)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    documents = read_table(spark, folder, "documents")
    return toxicity.build_toxicity_report(
        documents, train_toxicity_model(spark, folder)
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token planes, then read back and checksum each one."""
    output_path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)
    token_planes.write_tokens(
        read_table(spark, folder, "documents"), output_path, vocabulary
    )
    return _with_checksum(token_planes.read_documents(spark, output_path)).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return line_dedup.build_line_dedup_report(read_table(spark, folder, "documents"))


def train_quality_model(corpus: DataFrame, folder: str) -> quality.RatioModel:
    """Fit a ratio model on `corpus`, using the documents labelled as good as the trusted set."""
    spark = corpus.sparkSession
    positive_labels = read_table(spark, folder, "labels").filter("quality = 1")
    return quality.fit_ratio_model(
        corpus,
        filter_by_doc_ids(read_table(spark, folder, "documents"), positive_labels),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and likelihood ratio, and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    return quality.build_quality_report(
        documents, train_quality_model(documents, folder)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a class bigram model, holding one in seven out of training."""
    documents = read_table(spark, folder, "documents")
    model = class_model.train_class_model(documents.filter(~_is_held_out()))
    scores = class_model.score_documents(documents, model)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), *scores.columns[1:]
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def pack_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each piece's position, ids and checksum."""
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=2)
    return _with_checksum(packing.pack_documents(documents, vocabulary, capacity=1024))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_training_pieces(read_table(spark, folder, "documents")).drop("ids")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.find_near_duplicates(read_table(spark, folder, "documents"))


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = sentence_pieces.SentencePieceModel(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return sentence_pieces.encode_documents(
        read_table(spark, folder, "documents"), model
    )


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 7 <=> 2")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))
