"""Correctness and performance tests for record serialization and hash sorting."""

import time
import timeit
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quarterlight.llm.arrays import argsort_hashes, mix64
from quarterlight.llm.parcels import serialize_records, to_records, deserialize_records

RECORD_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])


@pytest.mark.parametrize(
    ("count", "per_parcel"),
    [(0, 1), (1, 1), (50, 1), (40_000, 17_000), (40_000, 40_000)],
)
def test_record_serialization_round_trip(count, per_parcel):
    indices = np.arange(count)
    records = to_records(RECORD_DTYPE, mix64(indices), indices)
    _, payloads = serialize_records(records, indices // per_parcel)
    actual, lengths = deserialize_records(pa.array(payloads, pa.binary()), RECORD_DTYPE)
    assert (
        actual.tolist() == records.tolist()
        and lengths.tolist() == np.bincount(indices // per_parcel).tolist()
    )


def test_compressed_serialization_is_faster_than_naive_byte_transpose():
    def measure_cpu_seconds(func) -> float:
        return min(timeit.repeat(func, timer=time.thread_time, number=2, repeat=9))

    indices = np.arange(400_000)
    records = to_records(RECORD_DTYPE, mix64(indices), np.ones_like(indices))
    destinations = indices // 10_000
    baseline_seconds = measure_cpu_seconds(
        lambda: [
            batch.T.tobytes()
            for batch in records.view(np.uint8).reshape(40, -1, RECORD_DTYPE.itemsize)
        ]
    )
    assert (
        measure_cpu_seconds(lambda: serialize_records(records, destinations, -1))
        < baseline_seconds
    )


def test_argsort_hashes_is_stable_with_ties_and_low_bit_differences():
    hashes = mix64(np.arange(5000) % 40) ^ mix64(np.arange(5000)) % np.uint64(7)
    assert argsort_hashes(hashes).tolist() == hashes.argsort(kind="stable").tolist()


def test_argsort_hashes_avoids_extra_copy_when_one_pass_suffices():
    hashes = mix64(np.arange(100_000))
    tracemalloc.start()
    order = argsort_hashes(hashes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        order.tolist() == hashes.argsort().tolist() and peak_bytes < 2.5 * hashes.nbytes
    )
