import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fungo.llm.packing import pack, with_checksums, write_buckets
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import to_pandas


@pytest.mark.parametrize("max_length", [8, 1024])
def test_documents_split_losslessly_into_power_of_two_sequences(
    spark, vocabulary, tokenizer, max_length
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 3**seed) for seed in range(10))]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"length": F.lit("clash"), "task": F.lit(None).cast("int")}
    )
    sequences = to_pandas(
        with_checksums(pack(docs_df, vocabulary, 0, max_length)), "doc_id", "start"
    )
    assert sequences.doc_id.nunique() == len(texts)
    for doc_id, doc_sequences in sequences.groupby("doc_id"):
        token_ids = [*tokenizer.encode(texts[doc_id] or "").ids, 0]
        remainder_lengths = [
            1 << bit
            for bit in reversed(range(11))
            if len(token_ids) % max_length >> bit & 1
        ]
        assert (
            doc_sequences.length.tolist()
            == [max_length] * (len(token_ids) // max_length) + remainder_lengths
        )
        assert (
            doc_sequences.start == doc_sequences.length.cumsum() - doc_sequences.length
        ).all() and (doc_sequences.doc_tokens == len(token_ids)).all()
        assert (
            np.frombuffer(b"".join(doc_sequences.token_bytes), "<u4").tolist()
            == token_ids
        )
    assert sequences.ids_crc32.tolist() == [
        zlib.crc32(token_bytes) for token_bytes in sequences.token_bytes
    ]

    assert (
        sequences.sequence_id.is_unique
        and (sequences.length == 2**sequences.bucket).all()
    )
    for _, bucket in sequences.groupby("bucket"):
        assert sorted(bucket.bucket_slot) == list(range(len(bucket)))
        assert (bucket.groupby("batch").length.sum().iloc[:-1] == max_length).all()


def test_pack_handles_null_ids_duplicate_ids_and_empty_input(
    spark, vocabulary, tmp_path
):
    docs_df = create_documents_df(spark, ["a", "a", None], ids=[1, 1, None])
    write_buckets(pack(docs_df, vocabulary, 50256), str(tmp_path / "out"))
    assert sorted(path.name for path in tmp_path.glob("out/bucket*")) == [
        "bucket=0",
        "bucket=1",
    ]
    sequences = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(
        (str(sequence.doc_id), sequence.length) for sequence in sequences
    ) == [("1", 2), ("1", 2), ("None", 1)]
    assert len({sequence.sequence_id for sequence in sequences}) == 3
    assert pack(docs_df.limit(0), vocabulary, 0).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack(docs_df, vocabulary, 0, max_length=1000)
