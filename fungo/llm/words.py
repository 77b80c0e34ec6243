"""64-bit hashes of words and word shingles. Text is split on ASCII whitespace, and only A-Z is lowercased."""

import numpy as np

from fungo.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges, run_starts

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that chaining ``mix_hashes(a) + b`` gives an order-sensitive hash."""
    mixed = hashes * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def word_hashes(texts: RaggedArray) -> RaggedArray:
    """Hash the words of each text, in order. A word's hash is the sum of the hashes of its eight-byte lanes."""
    data = np.frombuffer(texts.values.tobytes().lower() + b" " * 8, np.uint8)
    is_whitespace = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    is_boundary = run_starts(is_whitespace)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(~is_whitespace[boundaries])
    starts = boundaries[word_runs]
    lengths = np.diff(boundaries)[word_runs]
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        masked_lanes = lanes[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix_hashes(
            mix_hashes(mix_hashes(masked_lanes) + remaining_bytes.view(np.uint64))
        )

    long_words = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_lane_counts)
    lane_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_lane_counts)
    hashes = hash_lanes(starts, lengths)
    np.add.at(
        hashes,
        word_indices,
        hash_lanes(
            starts[word_indices] + lane_offsets, lengths[word_indices] - lane_offsets
        ),
    )
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct word shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = word_hashes(texts)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size), 0)
    hashes = padded[:-shingle_size]
    for step in range(1, shingle_size):
        hashes = mix_hashes(hashes) + padded[step : step - shingle_size]
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    starts = words.offsets[:-1] + shingle_size * np.arange(words.size)
    return row_value_counts(
        RaggedArray(
            mix_hashes(hashes[concat_ranges(starts, counts)]).view(np.int64),
            lengths_to_offsets(counts),
        )
    )[0]


def row_value_counts(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the sorted, distinct values of each row and their counts within that row."""
    values = rows.values.copy()
    for start, end in zip(rows.offsets.tolist(), rows.offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.append(run_starts(values), True)
    is_first[rows.offsets] = True
    first_indices = np.flatnonzero(is_first)
    return RaggedArray(
        values[first_indices[:-1]], np.searchsorted(first_indices, rows.offsets)
    ), np.diff(first_indices)
