"""Suffix array for one shard of an index level, with suffixes compared only up to the minimum match length."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from fungo.llm.ragged import RaggedArray, concat_ranges, run_offsets, run_starts

_SCAN_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class SuffixArray:
    """A truncated suffix array over text fragments.

    ``order`` holds one position in ``texts`` for each distinct window of ``depth`` bytes, sorted by window content.
    ``doc_ids`` and ``places`` hold each fragment's source document and its byte offset in that document.
    """

    texts: RaggedArray
    doc_ids: np.ndarray
    places: np.ndarray
    depth: int
    order: np.ndarray

    @classmethod
    def build(
        cls,
        texts: RaggedArray,
        doc_ids: np.ndarray,
        doc_offsets: np.ndarray,
        depth: int,
    ) -> tuple[Self, np.ndarray]:
        """Build the suffix array and return it with the ``spans`` of all duplicate windows."""
        positions = concat_ranges(texts.offsets[:-1], texts.lengths - depth + 1).astype(
            np.int32
        )
        unsorted = cls(texts, doc_ids, doc_offsets, depth, positions)
        # Presort by the first eight bytes as integers, so the full-window sort runs on nearly sorted input.
        prefixes = np.ndarray(len(texts.values) - 7, ">u8", texts.values, strides=(1,))
        positions = positions[np.argsort(prefixes[positions].astype(np.uint64))]
        positions = positions[np.argsort(unsorted.windows(positions), kind="stable")]
        is_first = run_starts(unsorted.windows(positions))
        is_duplicate = ~(is_first & np.append(is_first[1:], True))
        return replace(unsorted, order=positions[is_first]), unsorted.spans(
            positions[is_duplicate]
        )

    def windows(self, positions: np.ndarray) -> np.ndarray:
        n_windows = max(len(self.texts.values) - self.depth + 1, 0)
        return np.ndarray(n_windows, f"S{self.depth}", self.texts.values, strides=(1,))[
            positions
        ]

    def scan(self, older: Self) -> tuple[Self, np.ndarray]:
        """Return a copy without the windows already in ``older``, and the matching ``spans`` from both arrays."""
        ranks, is_match = self._ranks_in(older)
        matches = np.hstack(
            [
                self.spans(self.order[is_match]),
                older.spans(older.order[ranks[is_match]]),
            ]
        )
        return replace(self, order=self.order[~is_match]), matches

    def merge(self, older: Self) -> Self:
        """Merge two suffix arrays that have no windows in common."""
        order = np.insert(
            older.order, self._ranks_in(older)[0], self.order + len(older.texts.values)
        )
        doc_ids = np.r_[older.doc_ids, self.doc_ids]
        doc_offsets = np.r_[older.places, self.places]
        return SuffixArray(
            RaggedArray.joined([older.texts, self.texts]),
            doc_ids,
            doc_offsets,
            self.depth,
            order,
        )

    def compacted(self) -> Self:
        """Return a copy without the fragments that ``order`` does not reference."""
        fragment_idx = self.texts.owners[self.order]
        is_live = np.bincount(fragment_idx, minlength=self.texts.size) > 0
        live_idx = np.flatnonzero(is_live)
        lengths = self.texts.lengths
        order = self.order - np.cumsum(lengths * ~is_live, dtype=np.int32)[fragment_idx]
        texts = RaggedArray.of_bytes(self.texts.as_binary().take(live_idx))
        return SuffixArray(
            texts, self.doc_ids[live_idx], self.places[live_idx], self.depth, order
        )

    def spans(self, positions: np.ndarray) -> np.ndarray:
        """Return spans covering the windows at ``positions``, as a (3, n) array of document ids, offsets and sizes."""
        positions = np.sort(positions)
        runs = run_offsets(positions - np.arange(len(positions)))
        starts = positions[runs[:-1]]
        fragment_idx = np.searchsorted(self.texts.offsets, starts, "right") - 1
        doc_offsets = (
            self.places[fragment_idx] + starts - self.texts.offsets[fragment_idx]
        )
        return np.stack(
            [self.doc_ids[fragment_idx], doc_offsets, np.diff(runs) + self.depth - 1]
        )

    def _ranks_in(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan both arrays and return each window's insertion index in ``other`` and whether it occurs there."""
        windows = self.windows(self.order)
        ranks = np.full(len(windows), len(other.order))
        is_match = np.zeros(len(windows), bool)
        cursor = 0
        for start in range(0, len(other.order), _SCAN_BATCH_SIZE):
            other_windows = other.windows(other.order[start : start + _SCAN_BATCH_SIZE])
            window_slice = slice(
                cursor,
                cursor := int(np.searchsorted(windows, other_windows[-1:], "right")[0]),
            )
            batch_ranks = np.searchsorted(other_windows, windows[window_slice])
            ranks[window_slice], is_match[window_slice] = (
                start + batch_ranks,
                other_windows[batch_ranks] == windows[window_slice],
            )
        return ranks, is_match
