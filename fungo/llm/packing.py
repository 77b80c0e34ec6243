"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 2,600 tokens is split into training sequences of 1024, 1024, 512, 32 and 8 tokens. Sequences of equal
length form a bucket from which batches are drawn. No sequence crosses a document boundary or needs padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fungo.llm.bpe import Encoder
from fungo.llm.ragged import RaggedArray, lengths_to_offsets
from fungo.llm.tasks import Batches, map_batches, to_utf8_bytes
from fungo.llm.vocabulary import Vocabulary
from fungo.operators.lookup import join_lookup
from fungo.sources.workspace import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_bytes binary, place long"


def pack(
    docs: DataFrame, vocabulary: Vocabulary, eos_token_id: int, max_length: int = 1024
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and return one row per sequence.

    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate the sequence in its document, and ``token_bytes`` holds
    its token ids as little-endian unsigned 32-bit integers. ``bucket`` is log2 of the length, ``bucket_slot`` is a
    contiguous zero-based index within the bucket, and ``sequence_id`` is unique across buckets. Sequences with the
    same ``bucket`` and ``batch`` total ``max_length`` tokens, except in a bucket's last batch. Indices follow the
    input order.

    A null or empty text becomes the single-token document ``[eos_token_id]``. Every row is packed, even with a null
    or duplicate ``doc_id``. Other columns are ignored. Tokens are written once, and only one count per task and
    bucket is shuffled.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def split_into_sequences(batches: Batches) -> Batches:
        next_slot = np.zeros(len(bucket_lengths), np.int64)
        for batch in batches:
            for rows, ids in encoder.value.encode(batch["text"]):
                tokens = np.insert(
                    ids.values.astype("<u4"), ids.offsets[1:], eos_token_id
                )
                doc_lengths = ids.lengths + 1
                counts = doc_lengths[:, None] // bucket_lengths
                counts[:, 1:] &= 1
                doc_indices, bucket_indices = np.divmod(
                    np.repeat(np.arange(counts.size), counts.ravel()),
                    len(bucket_lengths),
                )
                sequences = RaggedArray(
                    tokens, lengths_to_offsets(bucket_lengths[bucket_indices])
                )
                local_slots = np.empty(len(bucket_indices), np.int64)
                for bucket, count in enumerate(counts.sum(axis=0)):
                    local_slots[bucket_indices == bucket] = next_slot[
                        bucket
                    ] + np.arange(count)
                    next_slot[bucket] += count
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": sequences.offsets[:-1]
                        - lengths_to_offsets(doc_lengths)[doc_indices],
                        "length": sequences.lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "token_bytes": sequences.as_binary(),
                        "place": local_slots,
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    # Materialize before counting so that a retried task cannot produce rows inconsistent with the counts.
    sequences = materialize(
        map_batches(texts, split_into_sequences, _PIECE_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    partition_offsets = materialize(
        sequences.groupBy("length", "task")
        .count()
        .select("length", "task", preceding_count.alias("earlier"))
    )
    return join_lookup(sequences, partition_offsets, ["length", "task"]).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "token_bytes",
        "bit_count(length - 1) AS bucket",
        "earlier + place AS bucket_slot",
        f"bucket_slot * {len(bucket_lengths)} + bucket AS sequence_id",
        f"bucket_slot * length div {max_length} AS batch",
    )


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Add validation columns for data loaders: the CRC-32 of the token ids and their sequence offset (always 0)."""
    leading_columns = [
        "doc_id",
        "start",
        "length",
        "crc32(token_bytes) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
    ]
    return sequences.selectExpr(
        *leading_columns,
        "0L AS offset",
        "bucket",
        "bucket_slot",
        "batch",
        "token_bytes",
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences as Parquet to a new directory, partitioned by bucket so loaders can read batches per bucket."""
    sequences.sortWithinPartitions("bucket", "bucket_slot").write.partitionBy(
        "bucket"
    ).parquet(output_dir)
