"""Text batches stored in one contiguous UTF-8 buffer, for vectorized word splitting, hashing and span operations."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quarterlight.llm.arrays import (
    GOLDEN_GAMMA,
    flag_run_starts,
    mix64,
    lengths_to_offsets,
    find_runs,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 32


def byte_class(members: bytes, negated: bool = False) -> bytes:
    """Build a lookup table for ``Texts.flags`` that matches the given bytes, or all others if ``negated``."""
    return bytes((byte in members) != negated for byte in range(256))


NOT_SPACE = byte_class(b" \t\n\v\f\r", negated=True)
# ASCII letters and digits, plus all non-ASCII bytes.
WORD_BYTES = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array whose values have the given byte lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each value, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each newline-terminated so that no word or line spans two texts. Nulls become empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from an Arrow string or binary column."""
        values = (
            column.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return cls(
            b"\n".join([*values, b""]), lengths_to_offsets(byte_lengths(column) + 1)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each text."""
        return np.diff(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class``, which must exclude the newline."""
        return np.diff(self.flags(byte_table).nonzero()[0].searchsorted(self.offsets))

    def words(self, word_bytes: bytes = NOT_SPACE) -> "Spans":
        """Return the maximal runs of bytes that match a ``byte_class``, which must exclude the newline."""
        boundaries = np.diff(self.flags(word_bytes), prepend=False).nonzero()[0]
        return Spans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> "Spans":
        """Split each text on newlines; a text with n newlines has n + 1 lines."""
        ends = (self.codes == ord("\n")).nonzero()[0]
        return Spans(self, np.concatenate(([0], ends + 1))[:-1], ends)


@dataclass(frozen=True)
class Spans:
    """Byte ranges of ``texts.data``, sorted by start offset. Each lies within a single text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(cls, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Create spans from ranges in any order, merging those that overlap or are adjacent."""
        return cls(texts, *merge_ranges(starts, ends))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first span, followed by the total number of spans."""
        return self.starts.searchsorted(self.texts.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each span."""
        return np.arange(len(self.texts)).repeat(self.counts)

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each span."""
        return self.ends - self.starts

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        data, lengths = self.texts.data, self.lengths
        windows = sliding_uint64(data)
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = (lengths > 8).nonzero()[0]
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = (
                mix64(hashes[pending])
                ^ windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
            pending = pending[remaining > 8]
        bounds = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds),
            np.uint64,
        )
        return mix64(hashes)

    def contents(self) -> pa.Array:
        """Return the bytes of each span. Spans must not overlap."""
        return binary_array(self.texts.codes[self._covered()], self.lengths)

    def remaining_bytes(self) -> pa.Array:
        """Return each text's bytes with its spans removed. Spans must not overlap."""
        keep_mask = ~self._covered()
        keep_mask[self.texts.offsets[1:] - 1] = False
        return binary_array(
            self.texts.codes[keep_mask], self.texts.lengths - self.total(self.lengths)
        )

    def remaining_text(self) -> pa.Array:
        """Return each text without the characters that its spans fully or partially cover."""
        codes = self.texts.codes
        starts = self.starts
        ends = self.ends
        for _ in range(3):
            starts = np.maximum(
                starts - (codes[starts] >> 6 == 0b10), self.texts.offsets[self.rows]
            )
            ends = ends + (codes[ends] >> 6 == 0b10)
        return (
            Spans.merged(self.texts, starts, ends).remaining_bytes().view(pa.string())
        )

    def listed(self) -> pa.Array:
        """Return a ``SPANS_TYPE`` column with offsets relative to the start of each text."""
        text_starts = self.texts.offsets[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), spans)

    def _covered(self) -> np.ndarray:
        boundaries = np.concatenate(
            (
                [0],
                np.column_stack((self.starts, self.ends)).ravel(),
                [len(self.texts.data)],
            )
        )
        return (
            (np.arange(len(boundaries) - 1) & 1)
            .astype(bool)
            .repeat(np.diff(boundaries))
        )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = flag_run_starts(starts)
    is_run_start[1:] = starts[1:] > ends[:-1]
    run_starts, run_lengths = find_runs(is_run_start)
    return starts[run_starts], ends[run_starts + run_lengths - 1]


def decode_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column to Python strings. Nulls become empty, and invalid UTF-8 becomes the replacement character."""
    values = (
        column.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [value.decode(errors="replace") for value in values]
