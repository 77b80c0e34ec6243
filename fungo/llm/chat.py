"""Parse raw chat transcripts into canonical turns with a line-level hidden Markov model (HMM).

Each text line's hidden state encodes the speaker's role and whether the line starts or continues a turn. The features
from ``transcript_lines`` are emitted independently. Viterbi decoding runs over the whole transcript, so turn order
can resolve ambiguous markers, such as which role "Ann" has or whether "Note:" inside an answer is a new speaker.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.llm.tasks import Batches, make_udf, map_batches, to_utf8_bytes
from fungo.llm.transcript_lines import (
    N_FEATURE_VALUES,
    FEATURE_CARDINALITIES,
    ROLE_FEATURES,
    extract_line_features,
    split_lines,
)

ROLES = ("user", "assistant", "system")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 * r`` starts a turn for ``roles[r]`` and state ``2 * r + 1`` continues it.

    ``transitions`` has one row per source state plus a final row for the initial distribution.
    ``emissions`` has one row per feature value.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray

    def likeliest_states(self, observations: np.ndarray) -> list[int]:
        """Return the most likely state sequence using Viterbi decoding, breaking ties by lowest state index."""
        emission_scores = self.emissions[observations].sum(axis=1)
        best_scores = self.transitions[-1] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = best_scores[:, None] + self.transitions[:-1]
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + line_scores
        final_state = int(best_scores.argmax())
        return list(
            accumulate(
                reversed(backpointers),
                lambda state, prev: int(prev[state]),
                initial=final_state,
            )
        )[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        if not (lines := split_lines(transcript)):
            return []
        observations, marker_ends = extract_line_features(lines)
        states = zip(marker_ends, self.likeliest_states(observations))
        turn_roles = {
            line_number: self.roles[state // 2]
            for line_number, state in states
            if state % 2 == 0
        }
        return [
            (
                turn_roles[start],
                "\n".join(lines[start:end])[marker_ends[start] :].strip("\n"),
            )
            for start, end in pairwise([*turn_roles, len(lines)])
        ]


def train_transcript_model(
    transcripts: DataFrame, labels_col: str = "openers", roles: tuple[str, ...] = ROLES
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in labelled transcripts.

    Only the fixed-size count table is collected to the driver.

    ``labels_col`` holds one label per line of ``text``: the role if the line starts a turn, otherwise null. A
    transcript is skipped if its text or label array is null or empty, the line and label counts differ, a role is
    not in ``roles``, or the first line does not start a turn. Duplicate rows are counted each time. With no training
    data, all allowed transitions are equally likely.
    """
    n_states = 2 * len(roles)
    start_state = n_states
    emission_offset = n_states + 1
    shape = (emission_offset + N_FEATURE_VALUES, n_states)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for text, labels in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            lines = split_lines(text.decode())
            if (
                labels
                and labels[0]
                and len(labels) == len(lines)
                and {*labels} <= {None, *roles}
            ):
                label_states = (role and 2 * roles.index(role) for role in labels)
                states = np.array(
                    list(
                        accumulate(
                            label_states,
                            lambda prev, curr: prev | 1 if curr is None else curr,
                        )
                    )
                )
                observations, marker_ends = extract_line_features(lines)
                states = states[list(marker_ends)]
                row_indices = np.column_stack(
                    [[start_state, *states[:-1]], emission_offset + observations]
                )
                np.add.at(counts, (row_indices, states[:, None]), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    counts_df = map_batches(
        transcripts.select(to_utf8_bytes().alias("text"), labels_col),
        count_partition,
        "cell long, count long",
    )
    flat_indices, totals = counts_df.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros(shape)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return TranscriptModel(
        roles,
        _transition_log_probs(counts[:emission_offset]),
        _emission_log_probs(counts[emission_offset:]),
    )


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel, output_col: str = "turns"
) -> DataFrame:
    """Parse each full ``text`` into an array of (``role``, ``text``) turns, without a shuffle.

    Every line belongs to exactly one turn; only markers and a turn's leading and trailing empty lines are dropped.
    Null or blank transcripts have no turns, and those without markers are still assigned the most likely roles. Rows
    are parsed independently without deduplication. ``output_col`` replaces any existing column of that name, and
    other columns are preserved.
    """

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.turns(text.decode()) for text in texts.to_pylist()], _TURNS
        )

    parse_udf = make_udf(
        transcripts.sparkSession, parse, "array<struct<role: string, text: string>>"
    )
    return transcripts.withColumn(output_col, parse_udf(to_utf8_bytes()))


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping delimiters in the text with a space to prevent turn injection.

    Null text defaults to an empty string and a null role to the user role, so no turn is dropped. A null or empty
    array renders as an empty string.
    """

    def render_turn(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(ROLES[0]))
        text = F.coalesce(turn["text"], F.lit(""))
        for delimiter in (TURN_START, TURN_END):
            text = F.replace(
                text, F.lit(delimiter), F.lit(delimiter.replace("<", "< "))
            )
        return F.concat(
            F.lit(TURN_START), role, F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed transition log probabilities. A turn can start anywhere but must continue in the same role."""
    from_state, to_state = np.indices(counts.shape)
    allowed = (to_state % 2 == 0) | (to_state == from_state | 1)
    smoothed = (counts + 0.5) * allowed
    return np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True),
        np.full(counts.shape, -np.inf),
        where=allowed,
    )


def _emission_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute emission log probabilities, smoothed towards the distribution over all lines.

    Unseen feature values, such as a new speaker name, score the same for every state.
    """
    totals = counts.sum(axis=1, keepdims=True)
    is_turn_start = np.arange(counts.shape[1]) % 2 == 0

    def smooth(state_counts: np.ndarray) -> np.ndarray:
        return (
            state_counts + totals * len(FEATURE_CARDINALITIES) / max(totals.sum(), 1)
        ) / (state_counts.sum(axis=0) / len(FEATURE_CARDINALITIES) + 1)

    is_role_feature = np.repeat(
        [name in ROLE_FEATURES for name in FEATURE_CARDINALITIES],
        list(FEATURE_CARDINALITIES.values()),
    )
    pooled_counts = counts @ (is_turn_start[:, None] == is_turn_start)
    return np.log(
        np.where(is_role_feature[:, None], smooth(counts), smooth(pooled_counts)),
        0 * counts,
        where=totals > 0,
    )
