"""Store token ids as bit or byte planes compressed with zstandard.

A token folder holds two Parquet tables, so that Spark's own writer commits them on any file system:

* `chunks` has one row per batch of whole documents. A chunk's ids are split into fixed-size
  blocks, of which only the last may be shorter. Each block is transposed into planes: the lowest
  bit or byte of every id, then the next, and so on. Each plane is one zstandard frame, and
  `payload` is the concatenated frames. Planes above the vocabulary size are all zero and take
  almost no space.
* `index` records each chunk's offset in the global token stream and its range of documents. It is
  written last, so a folder without it is incomplete.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    cache_per_worker,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.tokenizer import ID_TYPE, DocumentEncoder, Vocabulary
from ordermill.sources.shared import releasing_shuffles

CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "block_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "frame_offsets": pa.list_(pa.int64()),
        "payload": pa.binary(),
    }
)
# Each row is megabytes of compressed data, so check sizes after every row and skip recompression.
CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class PlaneLayout:
    """Blocks of `block_ids` ids, in planes of `plane_bits`: 1 for bit planes, 8 for byte planes."""

    block_ids: int = 65_536
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "A plane is 1 or 8 bits wide, and a block holds at least one id."
            )

    @property
    def planes(self) -> int:
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def shuffle(self, block: np.ndarray) -> np.ndarray:
        """Transpose a block into one row of bytes per plane, least significant first."""
        planes = block.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def unshuffle(self, planes: np.ndarray, count: int) -> np.ndarray:
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress `ids` into one frame per plane, ordered by block."""
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        blocks = (
            ids[start : start + self.block_ids]
            for start in range(0, len(ids), self.block_ids)
        )
        return [
            compressor.compress(plane)
            for block in blocks
            for plane in self.shuffle(block)
        ]


def write_tokens(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Tokenize all documents and write their token ids to a new folder, by ascending `doc_id`.

    Every row is written, including duplicates. Null text is treated as empty and gets only the end
    id. Null `doc_id`s sort first, and ties are broken by text hash. Empty input produces an empty
    dataset that can still be read.
    """
    spark = documents.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    encoder = cache_per_worker(spark, partial(DocumentEncoder, vocabulary))
    chunks = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(
            partial(_encode_chunks, encoder, layout), from_arrow_schema(CHUNK_SCHEMA)
        )
    )
    with releasing_shuffles(spark):
        chunks.write.options(**CHUNK_FILE_OPTIONS).parquet(f"{folder}/chunks")
    _build_chunk_index(_read_chunks(spark, folder)).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per chunk with its offset, document range and size in bytes."""
    return spark.read.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    chunks = _read_chunks_with_offsets(spark, folder, read_index(spark, folder))
    return chunks.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as one row of `start` and `ids` per chunk.

    The index is used to skip files, and only blocks that overlap the range are decompressed.
    """
    overlap_condition = f"greatest(start, {start}) < least(start + n_ids, {stop})"
    index = read_index(spark, folder).where(overlap_condition)
    min_shard, max_shard = index.agg(F.min("shard"), F.max("shard")).first()
    chunks = _read_chunks_with_offsets(spark, folder, index).where(
        F.col("shard").between(min_shard, max_shard)
    )
    return chunks.where(overlap_condition).mapInArrow(
        partial(_decode_range, start, stop), "start long, ids binary"
    )


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(CHUNK_SCHEMA)).parquet(
        f"{folder}/chunks"
    )


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    # A shard is one write partition, so the window and broadcast only handle a row per partition.
    cumulative_window = Window.orderBy("shard")
    shard_offsets = (
        chunks.groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
        .select(
            "shard",
            (F.sum("size").over(cumulative_window) - F.col("size")).alias(
                "shard_start"
            ),
        )
    )
    return chunks.join(F.broadcast(shard_offsets), "shard").selectExpr(
        "shard",
        "start_in_shard",
        "shard_start + start_in_shard AS start",
        "n_ids",
        "doc_ids[0] AS first_doc_id",
        "element_at(doc_ids, -1) AS last_doc_id",
        "element_at(frame_offsets, -1) AS n_bytes",
    )


def _read_chunks_with_offsets(
    spark: SparkSession, folder: str, index: DataFrame
) -> DataFrame:
    """Read the chunks of the shards in `index` and add `start`, without shuffling payloads."""
    shard_offsets = index.selectExpr(
        "shard", "start - start_in_shard AS shard_start"
    ).distinct()
    chunks = _read_chunks(spark, folder).join(F.broadcast(shard_offsets), "shard")
    return chunks.withColumn("start", F.expr("shard_start + start_in_shard"))


def _encode_chunks(
    encoder: Callable[[], DocumentEncoder],
    layout: PlaneLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    start_in_shard = 0
    for batch in split_text_batches(batches):
        ids, offsets = encoder().encode(batch["text"])
        frames = layout.compress(ids)
        chunk = {
            "shard": batch["shard"][0].as_py(),
            "start_in_shard": start_in_shard,
            "n_ids": len(ids),
            "doc_ids": batch["doc_id"].to_pylist(),
            "doc_offsets": offsets,
            "block_ids": layout.block_ids,
            "plane_bits": layout.plane_bits,
            "frame_offsets": sizes_to_offsets([len(frame) for frame in frames]),
            "payload": b"".join(frames),
        }
        yield pa.RecordBatch.from_pylist([chunk], CHUNK_SCHEMA)
        start_in_shard += len(ids)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _decode_chunk_ids(chunk: dict, start: int, stop: int) -> np.ndarray:
    """Decode a chunk's ids in [`start`, `stop`), decompressing only the blocks that hold them."""
    layout = PlaneLayout(chunk["block_ids"], chunk["plane_bits"])
    decompress = zstandard.ZstdDecompressor().decompress
    payload = memoryview(chunk["payload"])
    frame_offsets = chunk["frame_offsets"]
    block_size = layout.block_ids
    decoded_blocks = []
    for block in range(start // block_size, (stop - 1) // block_size + 1):
        frames = range(block * layout.planes, (block + 1) * layout.planes)
        data = b"".join(
            decompress(payload[frame_offsets[frame] : frame_offsets[frame + 1]])
            for frame in frames
        )
        planes = np.frombuffer(data, np.uint8).reshape(layout.planes, -1)
        decoded_blocks.append(
            layout.unshuffle(
                planes, min(block_size, chunk["n_ids"] - block * block_size)
            )
        )
    return np.concatenate(decoded_blocks)[start % block_size :][: stop - start]


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        offsets = np.array(chunk["doc_offsets"], np.int64)
        yield pa.record_batch(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "start": chunk["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    _decode_chunk_ids(chunk, 0, chunk["n_ids"]), offsets
                ),
            }
        )


def _decode_range(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        overlap_start = max(start, chunk["start"])
        ids = _decode_chunk_ids(
            chunk,
            overlap_start - chunk["start"],
            min(stop - chunk["start"], chunk["n_ids"]),
        )
        yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})
