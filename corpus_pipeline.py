"""Convert raw documents into packed training sequences. Part of `ordermill.llm`.

Each stage takes the SparkSession, the previous stage's output and the source directory, whose
`labels` table is used to train the two filters. All stages but the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import line_dedup, quality, queries, simhash, toxicity
from ordermill.llm.corpus import read_table
from ordermill.sources.shared import passing_stages, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or rejected by the quality model."""
    return quality.drop_low_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines, keeping all documents and recomputing `n_chars`."""
    deduplicated = line_dedup.dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return queries.pack_training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_fns, packing_fn = (stage_fn for _, stage_fn in STAGES)
    with passing_stages(spark) as checkpoint:
        for cleaning_fn in cleaning_fns:
            docs = checkpoint(cleaning_fn(spark, docs, sf_dir))
        return stage(packing_fn(spark, docs, sf_dir))
