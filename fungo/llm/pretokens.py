"""Pre-tokenisation: split texts into the words that byte-level BPE encodes independently.

A word is a contraction, a run of letters, digits or symbols with at most one leading space, or a run of whitespace.
These rules only compare adjacent characters, so whole batches are split with vectorised array operations.
"""

import re
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from fungo.llm.ragged import RaggedArray, concat_ranges

LETTER, DIGIT, SIGN, BLANK = range(4)
# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE, _APOSTROPHE = b" '"


def word_offsets(
    texts: RaggedArray, special_tokens: Sequence[bytes] = ()
) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last.

    Texts must be valid UTF-8. A special token counts as one word.
    """
    data = texts.values
    special_spans = _find_special_tokens(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans.ravel()] = True
    char_classes = _classify_bytes(data)
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word: a space prefixes that word, any other is its own word.
    is_whitespace = char_classes == BLANK
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_prefix_space = is_last_whitespace & (data[:-1] == _SPACE)
    is_word_start[:-2] |= is_prefix_space
    is_word_start[1:-1] &= ~is_prefix_space
    standalone_offsets = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    for _ in range(2):
        standalone_offsets -= data[standalone_offsets] >> 6 == 0b10
    is_word_start[standalone_offsets] = True

    apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    is_word_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_word_start)


def _find_special_tokens(texts: RaggedArray, tokens: Sequence[bytes]) -> np.ndarray:
    """Return the start and end offsets of every leftmost-longest token match within each text."""
    raw = texts.values.tobytes()
    spans = []
    if present_tokens := sorted(
        (token for token in tokens if token in raw), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for bounds in pairwise(texts.offsets.tolist())
            for match in pattern.finditer(raw, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[unique_code_points] = [
        _classify_code_point(point) for point in unique_code_points.tolist()
    ]
    char_classes[non_ascii_offsets] = np.repeat(
        class_lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", DIGIT: "1", SIGN: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(pre_tokenize(sample + chr(point))) == 1
        ),
        BLANK,
    )
