"""Small synthetic documents and shared helpers for the tests."""

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm.corpus import read_table
from ordermill.llm.queries import BYTE_BPE_FILE
from ordermill.llm.tokenizer import resolve_tokenizer_path
from tests.support import get_data_dir, create_dataframe

MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 4,
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_0 _1 _salt a.b bucket document fingerprint grade ids kept line lines piece position score "
    "shard verdict words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du ba gi".split()
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    word_syllables = (
        rng.choices(syllables, weights, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def load_labelled_corpus(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Load the documents and labels tables from the largest provided dataset."""
    data_dir = get_data_dir("sf0.1")
    return read_table(spark, data_dir, "documents"), read_table(
        spark, data_dir, "labels"
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "Éa ÉA\xa0b   😀\x00 it's <|endoftext|>  #1\n\nİ x\x1cy\u3000 z\r\n"),
    (6, "a row that is there twice\nwith two lines"),
    (6, "a row that is there twice\nwith two lines"),
    (7, "one id"),
    (7, "but two texts"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), generate_text(0, 30_000)),
    (2**63 - 1, "z" * 3000),
]


def make_documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text`, followed by `CONFLICTING_COLUMNS`."""
    df = create_dataframe(spark, "doc_id bigint, text string", records).coalesce(2)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [word.encode().lower().decode() for word in words] if lower else words


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = BYTE_BPE_FILE
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
