"""Batch small records into binary blobs to reduce shuffle overhead.

Word and shingle statistics take a few bytes each, far less than Spark's per-row overhead. Each task therefore
serializes all its records for one destination into a single blob (a "parcel"), and Spark shuffles the blobs.
"""

import numpy as np
import pyarrow as pa
import zstandard

from quarterlight.llm.arrays import flag_run_starts, find_runs

# Small enough for a batch to stay in the CPU cache while its byte planes are transposed back into records.
_RECORDS_PER_BATCH = 16_384


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets. Sorted hashes give sorted bucket ids."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)


def to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine columns into a structured array of the given dtype."""
    return np.rec.fromarrays(columns, dtype=dtype).view(np.ndarray)


def serialize_records(
    records: np.ndarray, destinations: np.ndarray, level: int = 1
) -> tuple[np.ndarray, list[bytes]]:
    """Compress each run of records with the same destination into a blob. Return the run start indices and blobs.

    Bytes are grouped by their offset in the record (byte planes), so unused high bytes of small values compress away.
    """
    planes = records.view(np.uint8).reshape(-1, records.itemsize).T
    compress = zstandard.ZstdCompressor(level=level).compress
    starts, sizes = find_runs(flag_run_starts(destinations))
    # On non-contiguous arrays, ``tobytes`` is several times slower than a copy.
    return starts, [
        compress(planes[:, start : start + size].copy().ravel())
        for start, size in zip(starts, sizes)
    ]


def deserialize_records(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records decoded from all blobs, in order, and the record count of each blob."""
    planes, record_counts = _decode_byte_planes(blobs, dtype.itemsize)
    records = np.empty(record_counts.sum(), dtype)
    output_planes = records.view(np.uint8).reshape(-1, dtype.itemsize).T
    # Copy one plane at a time; otherwise NumPy would start an inner loop for the few bytes of every record.
    for batch_start in range(0, len(records), _RECORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _RECORDS_PER_BATCH)
        for output_plane, plane in zip(output_planes, planes):
            output_plane[batch] = plane[batch]
    return records, record_counts


def _decode_byte_planes(
    blobs: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decompressed bytes, with one row per byte offset in a record, and the record count of each blob."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(blob.as_buffer()), np.uint8).reshape(width, -1)
        for blob in blobs
    ]
    record_counts = np.array([chunk.shape[1] for chunk in chunks], np.int64)
    return (
        chunks[0]
        if len(chunks) == 1
        else np.hstack([np.empty((width, 0), np.uint8), *chunks])
    ), record_counts
