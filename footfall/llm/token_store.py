"""Read and write token ids as flat binary shards with Elias-Fano encoded document boundaries.

A store is a folder of ``*.tokens`` shards, whose names sort in document order, and a Parquet
``manifest`` that lists each shard with its document keys. Each shard has the following layout:

1. The concatenated token ids as little-endian uint16, or uint32 if the vocabulary requires it.
   Training code can memory-map them directly.
2. The document boundaries, at about ``2 + log2(mean length)`` bits each instead of 64.
3. A trailer: the token count (8 bytes), the bytes per id (4 bytes) and the magic bytes ``EFT1``.
"""

import itertools
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType
from tokenizers import Tokenizer

from footfall.functions.columns import column
from footfall.llm.blocks import (
    block_slices,
    lengths_to_offsets,
    release_memory,
    sanitize_text,
)
from footfall.llm.elias_fano import EliasFano
from footfall.llm.encoding import Encoder, supports_wordwise_encoding
from footfall.session import create_literal_df
from footfall.sources.storage import StoragePath

SHARD_TOKENS = 2**28
SHARD_DOCUMENTS = 2**17

_TRAILER_FORMAT = "<QI4s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC = b"EFT1"
_ENCODED_BYTES = 2**21
_READ_TOKENS = 2**20

# Document keys, concatenated token ids, and the token count of each document.
_Block = tuple[pa.Array, np.ndarray, np.ndarray]


class Shard:
    """Random-access reader for the documents in an open shard. Does not require a Spark session."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER_BYTES
        trailer = (
            file.read_at(_TRAILER_BYTES, trailer_offset) if trailer_offset > 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("the file is not a token shard, or it was cut off")
        n_tokens, self._width, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_offset = n_tokens * self._width
        self.boundaries = EliasFano.from_bytes(
            file.read_at(trailer_offset - index_offset, index_offset)
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.ids(*self.boundaries.select(number, number + 2))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, ignoring document boundaries."""
        buffer = self._file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(buffer, f"<u{self._width}")


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    order_by: Sequence[Column] | None = None,
    shard_tokens: int = SHARD_TOKENS,
    shard_documents: int = SHARD_DOCUMENTS,
) -> None:
    """Tokenize each text, append ``end_id``, and write a token store to a new or empty folder.

    Documents are sorted ascending by ``order_by`` (by key if omitted), with nulls last. Tied rows
    are all written, ordered by a hash of their key and text. A null or empty text is stored as just
    ``end_id``. Other columns are ignored. A shard is closed after the block of texts that reaches
    either size limit, so a document is never split across shards, regardless of its length.

    Texts are shuffled once and tokenized by the task that writes them. A shard is moved to its
    final path only when complete, and task retries are idempotent. The store is valid once Spark
    has committed the manifest.
    """
    target = StoragePath(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    location = str(target)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    by_word = supports_wordwise_encoding(tokenizer_json)
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = "<u2" if max_id < 2**16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json, by_word)
            for row_slice in block_slices(
                batch["text"], _ENCODED_BYTES, shard_documents
            ):
                ids, lengths = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(
                    ids.astype(id_dtype), np.cumsum(lengths), end_id
                )
                # Copy the keys, since a slice would also keep the batch's texts in memory.
                yield pa.concat_arrays(
                    [batch["key"][row_slice]]
                ), ids_with_eos, lengths + 1
            del batch
        del encoder
        release_memory()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = encode(batches)
        token_offset = 0
        for shard_index, first_block in enumerate(blocks):
            name = f"{partition_id:07d}-{shard_index:05d}.tokens"
            pending = itertools.chain([first_block], blocks)
            keys, n_tokens = _write_shard(
                f"{location}/{name}", pending, shard_tokens, shard_documents
            )
            entry = {
                "shard": name,
                "task": partition_id,
                "start_in_task": token_offset,
                "n_tokens": n_tokens,
            }
            keys_column = pa.ListArray.from_arrays([0, len(keys)], keys)
            yield pa.RecordBatch.from_pylist([entry]).append_column("keys", keys_column)
            token_offset += n_tokens

    manifest_schema = StructType.fromDDL(
        "shard string, task long, start_in_task long, n_tokens long"
    )
    manifest_schema.add("keys", ArrayType(docs.schema[key].dataType))
    sorted_docs = _sort_documents(docs, key, text, order_by or [column(key)])
    sorted_docs.mapInArrow(write_shards, manifest_schema).write.parquet(
        f"{location}/manifest"
    )


def stored_order() -> list[Column]:
    """Return ``order_by`` expressions that preserve the write order of a file-based table."""
    file = input_file_name()
    return [length(file), file, input_file_block_start(), monotonically_increasing_id()]


def read_token_store(
    spark: SparkSession, folder: str, *, key: str = "doc_id", with_ids: bool = True
) -> DataFrame:
    """Read a token store into a DataFrame with one row per document.

    The columns are the key, ``start`` (global token offset), ``n_tokens`` (including the end id),
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers), ``shard`` (file path)
    and, if ``with_ids`` is set, ``ids``.
    """
    location = str(StoragePath(spark, folder))
    manifest = spark.read.parquet(f"{location}/manifest")
    # There is only one row per writer task, which bounds the size of the collect and broadcast.
    task_sizes = sorted(manifest.groupBy("task").agg(F.sum("n_tokens")).collect())
    task_offsets = itertools.accumulate((size for _, size in task_sizes), initial=0)
    tasks = create_literal_df(
        spark,
        zip((task for task, _ in task_sizes), task_offsets, itertools.count()),
        "task long, task_start long, reader int",
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, keys in zip(*batch.columns):
                for doc_batch in _read_shard(
                    f"{location}/{name}", start.as_py(), keys.values
                ):
                    renamed = doc_batch.rename_columns(
                        [key, *doc_batch.schema.names[1:]]
                    )
                    yield renamed if with_ids else renamed.drop_columns("ids")
        release_memory()

    fields = StructType.fromDDL(
        "start long, n_tokens long, ids_crc32 long, shard string"
        + ", ids array<int>" * with_ids
    )
    key_field = StructField(key, manifest.schema["keys"].dataType.elementType)
    return (
        manifest.join(broadcast(tasks), "task")
        .repartitionById(max(len(task_sizes), 1), "reader")
        .select(
            "shard", (col("task_start") + col("start_in_task")).alias("start"), "keys"
        )
        .mapInArrow(read_shards, StructType([key_field, *fields]))
    )


def _sort_documents(
    docs: DataFrame, key: str, text: str, order_by: Sequence[Column]
) -> DataFrame:
    sort_keys = {f"rank_{i}": expr for i, expr in enumerate(order_by)}
    # Salt with the source partition id so heavily duplicated rows can span several range partitions.
    sort_keys |= {
        "tie": xxhash64(column(key), column(text)),
        "origin": spark_partition_id(),
    }
    sort_order = [asc_nulls_last(name) for name in sort_keys]
    return (
        docs.select(column(key), sanitize_text(text), *sort_keys.values())
        .toDF("key", "text", *sort_keys)
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select("key", "text")
    )


def _write_shard(
    location: str, blocks: Iterable[_Block], max_tokens: int, max_documents: int
) -> tuple[pa.Array, int]:
    """Write blocks until the shard is full, then return its document keys and token count."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    keys = []
    lengths = []
    n_tokens = 0
    n_documents = 0
    with filesystem.open_output_stream(temp_path) as file:
        for block_keys, ids, block_lengths in blocks:
            file.write(ids.tobytes())
            keys.append(block_keys)
            lengths.append(block_lengths)
            n_tokens, n_documents = n_tokens + len(ids), n_documents + len(block_keys)
            if n_tokens >= max_tokens or n_documents >= max_documents:
                break
        file.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        file.write(struct.pack(_TRAILER_FORMAT, n_tokens, ids.itemsize, _MAGIC))
    filesystem.move(temp_path, path)
    return pa.concat_arrays(keys), n_tokens


def _read_shard(
    location: str, shard_offset: int, keys: pa.Array
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        shard = Shard(file)
        if len(shard) != len(keys):
            raise ValueError(
                f"{location} does not hold the documents that the manifest lists"
            )
        bounds = shard.boundaries.select(0, len(shard) + 1)
        batch_starts = np.unique(bounds[:-1] // _READ_TOKENS, return_index=True)[1]
        for start, stop in itertools.pairwise([*batch_starts, len(shard)]):
            ids = shard.ids(bounds[start], bounds[stop]).astype("<i4")
            offsets = bounds[start : stop + 1] - bounds[start]
            spans = itertools.pairwise(offsets.tolist())
            yield pa.record_batch(
                {
                    "key": keys[start:stop],
                    "start": shard_offset + bounds[start:stop],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(ids[begin:end]) for begin, end in spans],
                    "shard": pa.repeat(location, stop - start),
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                }
            )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
