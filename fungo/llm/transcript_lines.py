"""Extract candidate speaker markers and categorical features from transcript lines."""

import re
import zlib
from collections import Counter

import numpy as np

# Matches candidate speaker markers, such as "User:", "### Human:", "[bot]", "**Ann:**" or "[12:03] <ann>".
# It also matches "Note:" or a quoted speaker; the model decides whether a line actually starts a turn.
_MARKER = re.compile(
    r"(?P<clock>\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
    r"(?P<before>[#>*\[<|(_\- ]{0,6})"
    r"(?P<name>[^\W\d_][\w.]{0,23}(?: \w{1,16})?)"
    r"(?P<after>[*_]{0,2}:[*_]{0,2}|[\]>|)*]{1,3}:?)"
    r"(?: |$)"
)
_ENDINGS = ".?!:"
_BULLETS = "-*•>#`"

# Number of categories per feature. Marker features are 0 for lines without a marker.
FEATURE_CARDINALITIES = {
    "marker_name": 4096,
    "marker_shape": 256,
    "shape_is_the_first_markers": 3,
    "turns_since_name": 5,
    "uses_of_name": 4,
    "length": 13,
    "beginning": 6,
    "ending": len(_ENDINGS) + 1,
    "follows_blank_line": 2,
    "in_code_block": 2,
}
# Features that predict the speaker's role. The others only predict whether a line starts a turn.
ROLE_FEATURES = ("marker_name", "turns_since_name", "length", "beginning", "ending")
N_FEATURE_VALUES = sum(FEATURE_CARDINALITIES.values())
_FEATURE_OFFSETS = np.cumsum([0, *FEATURE_CARDINALITIES.values()])[:-1]


def split_lines(transcript: str) -> list[str]:
    return re.split(r"\r?\n", transcript) if transcript.strip() else []


def extract_line_features(lines: list[str]) -> tuple[np.ndarray, dict[int, int]]:
    """Return the features of each non-blank line as indices into a shared one-hot feature space.

    Also return a mapping from each non-blank line's index to the end offset of its marker, or 0 if it has none.
    """
    line_indices = [line_idx for line_idx, line in enumerate(lines) if line.strip()]
    markers = [_MARKER.match(lines[line_idx]) for line_idx in line_indices]
    name_counts = Counter(marker["name"].lower() for marker in markers if marker)
    first_shape = next((_marker_shape(marker) for marker in markers if marker), None)
    last_seen = {}
    n_markers = 0
    in_code_block = False
    feature_rows = []
    for prev_idx, line_idx, marker in zip([-1, *line_indices], line_indices, markers):
        marker_features = (0, 0, 0, 0, 0)
        body = lines[line_idx]
        follows_blank = line_idx > prev_idx + 1
        if marker:
            name = marker["name"].lower()
            shape = _marker_shape(marker)
            body = body[marker.end() :]
            turns_since_name = (
                min(n_markers - last_seen[name], 3) if name in last_seen else 4
            )
            hash_buckets = _hash_bucket(name, "marker_name"), _hash_bucket(
                shape, "marker_shape"
            )
            marker_features = (
                *hash_buckets,
                1 + (shape == first_shape),
                turns_since_name,
                min(name_counts[name], 3),
            )
            if shape == first_shape and not in_code_block:
                last_seen[name], n_markers = n_markers, n_markers + 1
        length_bucket = min(len(body).bit_length(), FEATURE_CARDINALITIES["length"] - 1)
        feature_rows.append(
            (
                *marker_features,
                length_bucket,
                _classify_line_start(body),
                _ENDINGS.find(body[-1:] or " ") + 1,
                follows_blank,
                in_code_block,
            )
        )
        in_code_block ^= body.startswith("```")
    return np.array(feature_rows) + _FEATURE_OFFSETS, {
        line_idx: marker.end() if marker else 0
        for line_idx, marker in zip(line_indices, markers)
    }


def _marker_shape(marker: re.Match) -> str:
    return f"{bool(marker['clock'])}{marker['before']}name{marker['after']}"


def _hash_bucket(value: str, feature: str) -> int:
    return 1 + zlib.crc32(value.encode()) % (FEATURE_CARDINALITIES[feature] - 1)


def _classify_line_start(body: str) -> int:
    first_char = body[:1]
    category_flags = (
        not first_char.strip(),
        first_char.isupper(),
        first_char.islower(),
        first_char.isdigit(),
        first_char in _BULLETS,
        True,
    )
    return category_flags.index(True)
