"""Process full texts with NumPy in size-bounded blocks.

An Arrow batch can hold tens of megabytes, and vectorized code needs several times its input size
in working memory, so tasks process one block at a time. Texts are never split across blocks: an
oversized text gets its own block, so task memory scales with the longest text, not partition size.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from footfall.functions.columns import column

BLOCK_BYTES = 2**20
BLOCK_ROWS = 2**12


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def map_blocks(
    text: Column,
    block_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Column:
    """Apply ``block_fn`` to blocks of non-null texts. It must return one value per text."""

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in block_slices(texts, max_bytes, max_rows):
                yield block_fn(texts[block_slice])
            del texts
        release_memory()

    return process_batches(text)


def release_memory() -> None:
    """Release a finished task's unused memory to the operating system.

    Spark keeps idle Python workers for reuse. Their allocators would otherwise retain the freed
    memory, while a later JVM stage may need all of the executor's memory.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def block_slices(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An oversized text gets its own slice."""
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the ``len(texts) + 1`` boundary offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts and the ``len(texts) + 1`` boundary offsets."""
    points = np.frombuffer(
        str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def split_texts(
    texts: pa.Array, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each flagged byte. Return the segments and each text's offset into them.

    Segments are dictionary-encoded so that expensive work runs once per distinct segment.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of flagged bytes within each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1


def pack_prefix_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each range into a uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    masks = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    return windows[starts] & masks[np.minimum(ends - starts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
