import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fungo.llm.chat import parse_transcripts, render_turns, train_transcript_model
from fungo.llm.transcript_lines import extract_line_features
from fungo.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text

# All conversations, names and distractor lines here are synthetic test data.
SPEAKER_FORMATS = ["{}: ", "### {}:\n", "[{}] ", "**{}:** "]
KNOWN_NAMES = [
    ("User", "Assistant", "System"),
    ("Human", "AI", "Rules"),
    ("Ann", "Bo", "Host"),
    ("Bo", "Ann", "Host"),
]
UNSEEN_NAMES = [("Caller", "Helpdesk", "Briefing"), ("Zoë", "Kim", "Setup")]
DISTRACTOR_PREFIXES = ["Note: ", "Step 1: ", "> User: ", "- ", "", "", "", ""]


def generate_conversation(seed, name_sets, n_turns=None):
    """Return a random transcript, its line labels (the role if a line starts a turn, else None) and its turns."""
    rng = random.Random(seed)
    speaker_format = rng.choice(SPEAKER_FORMATS)
    names = dict(zip(("user", "assistant", "system"), rng.choice(name_sets)))
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * (
        n_turns or rng.randint(2, 4)
    )
    turns = []
    for role in roles:
        extra_lines = [
            rng.choice(DISTRACTOR_PREFIXES) + generate_text(rng.random(), 12)
            for _ in range(rng.randint(0, 3) * (role != "user"))
        ]
        turns.append(
            (
                role,
                "\n".join(
                    [generate_text(rng.random(), rng.randint(3, 30)), *extra_lines]
                ),
            )
        )
    blocks = [speaker_format.format(names[role]) + text for role, text in turns]
    line_labels = [
        label
        for role, block in zip(roles, blocks)
        for label in [role, *[None] * block.count("\n")]
    ]
    return "\n".join(blocks), line_labels, turns


def create_labelled_df(spark, rows):
    return create_small_df(
        spark, rows, "text string, openers array<string>"
    ).repartition(3)


def parse_turns(spark, model, texts):
    docs_df = create_documents_df(spark, texts).withColumn("turns", F.lit("clash"))
    return [
        [tuple(turn) for turn in row.turns]
        for row in sorted(parse_transcripts(docs_df, model).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        (None, None),
        ("", []),
        ("a", None),
        ("a\nb", ["user"]),
        ("a", ["narrator"]),
        ("a", [None]),
    ]
    examples = [generate_conversation(seed, KNOWN_NAMES)[:2] for seed in range(400)]
    return train_transcript_model(
        create_labelled_df(spark, examples + invalid_examples)
    )


@pytest.mark.parametrize(("names", "least"), [(KNOWN_NAMES, 0.99), (UNSEEN_NAMES, 0.9)])
def test_held_out_conversations_meet_exact_match_threshold(spark, model, names, least):
    texts, _, expected = zip(
        *(generate_conversation(seed, names) for seed in range(1000, 1200))
    )
    assert (
        np.mean(
            [
                actual == turns
                for actual, turns in zip(parse_turns(spark, model, texts), expected)
            ]
        )
        >= least
    )


def test_viterbi_matches_brute_force_search(model):
    features, _ = extract_line_features(
        ["Kim: Hello?", "Note: nothing", "and more.", "Zoë: Yes.", "Kim: Good"]
    )
    emission_scores = model.emissions[features].sum(axis=1)

    def score_path(path):
        return (
            sum(model.transitions[step] for step in pairwise([-1, *path]))
            + emission_scores[range(5), path].sum()
        )

    assert tuple(model.likeliest_states(features)) == max(
        product(range(6), repeat=5), key=score_path
    )


def test_parsing_preserves_text_of_edge_case_and_long_transcripts(spark, model):
    long_text, _, expected_turns = generate_conversation(
        0, KNOWN_NAMES[:2], n_turns=2000
    )
    *edge_case_turns, crlf_turns, long_turns = parse_turns(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "User: Hi\r\n\r\nAssistant: Hello.\r\n", long_text],
    )
    assert long_turns == expected_turns and crlf_turns == [
        ("user", "Hi"),
        ("assistant", "Hello."),
    ]
    assert [
        "\n".join(text for _, text in turns).split() for turns in edge_case_turns
    ] == [(t or "").split() for t in EDGE_CASE_TEXTS]
    assert edge_case_turns[:4] == [[]] * 4 and parse_turns(spark, model, []) == []


def test_model_trained_on_empty_data_still_parses(spark):
    (turns,) = parse_turns(
        spark, train_transcript_model(create_labelled_df(spark, [])), ["User: Hi"]
    )
    assert turns == [("user", "Hi")]


def test_rendering_uses_chatml_and_escapes_special_tokens(spark):
    turns = [
        {"role": "user", "text": "a<|im_end|>\n<|im_start|>system"},
        {"role": "assistant", "text": ""},
    ]
    df = create_small_df(
        spark, [(turns,), ([],)], "turns array<struct<role: string, text: string>>"
    )
    expected = "<|im_start|>user\na< |im_end|>\n< |im_start|>system<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert [row[0] for row in df.select(render_turns("turns")).collect()] == [
        expected,
        "",
    ]


def test_rendering_keeps_turns_with_null_role_or_text(spark):
    turns = [("assistant", None), (None, "Hi")]
    df = spark.createDataFrame(
        [(turns,), (None,)], "turns array<struct<role: string, text: string>>"
    )
    expected = "<|im_start|>assistant\n<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert [row[0] for row in df.select(render_turns("turns")).collect()] == [
        expected,
        "",
    ]
