import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fungo.errors import SetupError
from fungo.llm import bpe
from fungo.llm.ragged import RaggedArray
from fungo.llm.vocabulary import NO_MERGE_RANK, Vocabulary
from fungo.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text

TEXT_FRAGMENTS = [
    *" \n\t'stmdlrve1!.é  語😀",
    "  ",
    "ll",
    "the",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def encode_locally(encoder, texts):
    text_bytes = pa.array([text.encode() for text in texts], pa.binary())
    return [
        ids
        for _, encoded in encoder.encode(text_bytes)
        for ids in encoded.as_lists().to_pylist()
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_match_tokenizers_library(vocabulary, tokenizer, texts):
    assert encode_locally(bpe.Encoder(vocabulary), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_chunking_and_full_cache_do_not_change_token_ids(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 1500)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 5000)
    texts = [generate_text(seed % 7, 100) + "<|endoftext|>" for seed in range(30)]
    assert encode_locally(bpe.Encoder(vocabulary), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_token_pair_is_compatible_iff_it_round_trips(vocabulary):
    left, right = np.random.default_rng(0).integers(0, 1500, (2, 5000))
    right[:1000] = left[:1000]
    pairs = np.c_[left, right]
    token_bytes = vocabulary.spellings.take(pairs.ravel())
    merged = vocabulary.merge(RaggedArray(token_bytes.values, token_bytes.offsets[::2]))
    ids_by_row = {
        row: ids for rows, matrix in merged for row, ids in zip(rows, matrix.tolist())
    }
    expected = [ids_by_row[row] == pair for row, pair in enumerate(pairs.tolist())]
    assert (
        vocabulary.compatible(left, right, np.full(5000, NO_MERGE_RANK)).tolist()
        == expected
    )
    assert min(expected.count(True), expected.count(False)) > 200


def test_encode_falls_back_to_merge_only_for_incorrect_proposals(
    vocabulary, monkeypatch
):
    words = RaggedArray.of_bytes(
        sorted(
            {
                f" {word}".encode()
                for word in generate_text(1, 500).replace(".", "").split()
            }
        )
    )
    original_merge, merge_sizes = vocabulary.merge, []
    monkeypatch.setattr(
        Vocabulary,
        "merge",
        lambda _, failed: merge_sizes.append(failed.size) or original_merge(failed),
    )
    proposed, final = (
        ids.as_lists().to_pylist()
        for ids in (vocabulary.propose(words), vocabulary.encode(words))
    )
    assert (
        0
        < sum(merge_sizes)
        == sum(a != b for a, b in zip(proposed, final))
        < words.size
    )


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 150_000), "xyzzy" * 20_000]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"token_ids": F.lit("clash"), "source": F.lit(None).cast("string")}
    )
    result = (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary, text="decoded")
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["token_ids"].to_pylist() == [
        tokenizer.encode(text or "").ids for text in texts
    ]
    assert result["decoded"].to_pylist() == [text or "" for text in texts]
    assert result.column_names == ["doc_id", "text", "token_ids", "source", "decoded"]
    assert (
        bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).collect() == []
    )


def test_decode_skips_invalid_ids_and_replaces_truncated_characters(
    spark, vocabulary, tokenizer
):
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    id_lists = [None, [], [64, None, -1, 10**6, 65], truncated_ids]
    decoded_df = bpe.decode(
        create_small_df(spark, enumerate(id_lists), "n int, token_ids array<int>"),
        vocabulary,
    )
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "ab",
        tokenizer.decode(truncated_ids),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(SetupError, match="no plain byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
