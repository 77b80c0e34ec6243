"""Split texts into fragments so that identical windows get the same fragment key.

A *window* is a substring of ``window_size`` bytes within one text. Its *anchor*, or minimizer (Roberts et al., 2004),
is its substring of ``anchor_size`` bytes with the smallest hash. A *fragment* spans consecutive windows that share an
anchor and is keyed by that anchor's hash. The key depends only on a window's content, so the suffixes of a corpus
can be partitioned by key into independent shards, at a cost of a few bytes of text per suffix.
"""

from typing import NamedTuple

import numpy as np

from fungo.llm.ragged import RaggedArray, run_offsets, run_starts
from fungo.llm.words import mix_hashes

MIN_ANCHOR_BYTES = 8
_BLOCK_WINDOWS = 2**16


class Fragments(NamedTuple):
    """Byte spans of the texts indexed by ``rows``. A ``periodic`` span marks a known repeat rather than a fragment."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray


def extract_fragments(
    texts: RaggedArray, window_size: int, anchor_size: int
) -> Fragments:
    """Extract fragments from all texts using ``anchor_size``-byte anchors. Windows within a fragment are distinct."""
    block_starts = range(0, len(texts.values) - window_size + 1, _BLOCK_WINDOWS)
    empty = Fragments(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
    blocks = [
        empty,
        *(
            _extract_block_fragments(texts, start, window_size, anchor_size)
            for start in block_starts
        ),
    ]
    return Fragments(*map(np.concatenate, zip(*blocks)))


def _extract_block_fragments(
    texts: RaggedArray, block_start: int, window_size: int, anchor_size: int
) -> Fragments:
    data = texts.values[block_start : block_start + _BLOCK_WINDOWS + window_size - 1]
    hashes = _rolling_hashes(data, anchor_size)
    anchors = _sliding_argmin(hashes, window_size - anchor_size + 1)
    text_boundaries = (
        texts.offsets[
            slice(
                *np.searchsorted(texts.offsets, [block_start, block_start + len(data)])
            )
        ]
        - block_start
    )
    is_split = np.append(run_starts(anchors), True)
    is_split[
        np.clip([text_boundaries, text_boundaries - window_size + 1], 0, len(anchors))
    ] = True
    splits = np.flatnonzero(is_split)
    rows = np.searchsorted(texts.offsets, block_start + splits[:-1], "right") - 1
    in_bounds = block_start + splits[:-1] + window_size <= texts.offsets[rows + 1]
    rows = rows[in_bounds]
    starts = splits[:-1][in_bounds]
    sizes = np.diff(splits)[in_bounds] + window_size - 1
    keys = hashes[anchors[starts]].view(np.int64)

    # Periodic text produces the same fragment once per period. Keep one copy and emit the full span as a repeat.
    keep_mask = np.ones(len(rows), bool)
    is_periodic = np.zeros(len(rows), bool)
    runs = run_offsets(rows, keys, sizes)
    for run in np.flatnonzero(np.diff(runs) > 1):
        first, end = runs[run], runs[run + 1]
        span = data[starts[first] : starts[end - 1] + sizes[first]]
        period = starts[first + 1] - starts[first]
        if np.array_equal(span[period:], span[:-period]):
            starts[first + 1], sizes[first + 1], is_periodic[first + 1] = (
                starts[first],
                len(span),
                True,
            )
            keep_mask[first + 2 : end] = False
    fragments = Fragments(
        rows, block_start + starts - texts.offsets[rows], sizes, keys, is_periodic
    )
    return Fragments(*(column[keep_mask] for column in fragments))


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes, starting from 8-byte hashes and repeatedly doubling the width."""
    hashes = mix_hashes(
        np.ndarray(len(data) - MIN_ANCHOR_BYTES + 1, "<u8", data, strides=(1,))
    )
    for step in _doubling_steps(MIN_ANCHOR_BYTES, width):
        combined = mix_hashes(hashes[:-step])
        combined += hashes[step:]
        hashes = combined
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask
    minima |= np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, width):
        minima = np.minimum(minima[:-step], minima[step:])
    minima &= index_mask
    return minima.view(np.int64)


def _doubling_steps(width: int, target_width: int) -> list[int]:
    return (
        [min(width, target_width - width), *_doubling_steps(2 * width, target_width)]
        if width < target_width
        else []
    )
