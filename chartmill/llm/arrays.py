"""Vectorized NumPy helpers for byte access, word splitting and hashing over batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Lookup table of word bytes when splitting only on ASCII spaces, tabs and line breaks.
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_LENGTH_SEEDS = mix64(~np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64))


def pair_hashes(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair. `left` must already contain hashes."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15 + 2 * seed) + right)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = pair_hashes(hashes[:-step], hashes[step:], seed)
        current_width += step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the buffer of `data`. Offsets count elements, not bytes."""
    offsets_buffer = pa.py_buffer((offsets * data.itemsize).astype(np.int64))
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


@dataclass(frozen=True)
class Texts:
    """Strings or binary values in one buffer. Value `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow column, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        strided_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]


@dataclass(frozen=True)
class Words:
    """Word byte ranges for a batch of texts. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ) -> "Words":
        """Split texts into words, defined as maximal runs of the bytes set in `word_byte_mask`."""
        in_word = np.frombuffer(
            texts.data.tobytes().translate(word_byte_mask.tobytes()), dtype=bool
        )
        starts, ends = _find_run_bounds(in_word, texts.offsets)
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = _LENGTH_SEEDS.take(lengths, mode="clip")
        hashes = _update_hashes(hashes, self.texts.leading_bytes(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            blocks = self.texts.leading_bytes(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = _update_hashes(hashes[pending], blocks)
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            word_bytes = self.texts.data[self.starts[index] : self.ends[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - self.starts[indices]
        return binary_array(
            self.texts.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each run of masked words. Runs never cross texts."""
        return _find_run_bounds(mask, self.offsets)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within any of the given word index ranges."""
        size = len(self.starts) + 1
        depth = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        return depth[:-1] > 0

    def without(self, remove_mask: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Remove masked words and return each text's removed word count, spans and remaining text.

        Only the whitespace after a span is removed with it, so adjacent words stay separated.
        """
        run_starts, run_ends = self.runs(remove_mask)
        text_indices = self.text_numbers(run_starts)
        span_offsets = np.searchsorted(run_starts, self.offsets)
        data = self.texts.data
        offsets = self.texts.offsets

        continuation_positions = np.flatnonzero((data & 0xC0) == 0x80)
        text_starts, starts, ends = (
            byte_pos - np.searchsorted(continuation_positions, byte_pos)
            for byte_pos in (
                offsets[text_indices],
                self.starts[run_starts],
                self.ends[run_ends - 1],
            )
        )
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )

        cut_starts = self.starts[run_starts]
        cut_ends = np.minimum(
            np.append(self.starts, len(data))[run_ends], offsets[text_indices + 1]
        )
        output_data = np.delete(data, concat_ranges(cut_starts, cut_ends - cut_starts))
        output_offsets = (
            offsets - counts_to_offsets(cut_ends - cut_starts)[span_offsets]
        )
        return (
            np.diff(counts_to_offsets(run_ends - run_starts)[span_offsets]),
            list_array(spans, span_offsets),
            binary_array(output_data, output_offsets),
        )


def _update_hashes(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Update each hash with its next eight-byte block.

    The block is applied both before and after mixing, so the step cannot be inverted to construct
    a block that causes a collision.
    """
    return mix64(hashes ^ blocks) + blocks


def _find_run_bounds(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
