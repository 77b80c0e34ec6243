"""Speculative byte-level BPE that produces the same token ids as the tokenizers library.

Each task splits its texts into words and encodes every distinct word once. Greedy longest match proposes the tokens,
a vectorised check verifies that adjacent pairs are compatible, and only words that fail the check fall back to
iterative merging. No shuffle is required, and only the vocabulary is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.llm.pretokens import word_offsets
from fungo.llm.ragged import RaggedArray
from fungo.llm.tasks import make_udf, to_utf8_bytes
from fungo.llm.vocabulary import Vocabulary

# Encoding a chunk uses about 30x its size in intermediate arrays.
CHUNK_BYTES = 2**20
REMEMBERED_BYTES = 4 * 2**20


class Encoder:
    """Batch text encoder. When broadcast, it persists in the worker and caches recently encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Encode binary texts in chunks, yielding each chunk's row slice and token ids."""
        for row_slice, chunk in RaggedArray.of_bytes(texts).chunks(CHUNK_BYTES):
            offsets = word_offsets(chunk, list(self.vocabulary.specials))
            words = RaggedArray(chunk.values, offsets).as_binary().dictionary_encode()
            ids = self._ids_of(words.dictionary).take(words.indices.to_numpy())
            yield row_slice, RaggedArray(
                ids.values, ids.offsets[np.searchsorted(offsets, chunk.offsets)]
            )

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = RaggedArray.joined(
            [self._ids, self.vocabulary.encode(RaggedArray.of_bytes(uncached_words))]
        )
        self._words, self._ids = pa.concat_arrays([self._words, uncached_words]), ids
        return ids.take(cache_indices)

    def _forget(self) -> None:
        special_tokens = self.vocabulary.specials
        self._words = pa.array(list(special_tokens), pa.binary())
        self._ids = RaggedArray(
            np.array(list(special_tokens.values()), np.int32),
            np.arange(len(special_tokens) + 1),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Tokenise each full text into the ``ids`` column, replacing any existing column of that name.

    Null or empty text produces an empty array. Special tokens are encoded if they appear in the text but are never
    added. Rows are encoded independently without deduplication, and other columns are preserved.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [token_ids.as_lists() for _, token_ids in encoder.value.encode(texts)]
        )

    return docs.withColumn(
        ids,
        make_udf(docs.sparkSession, encode_texts, "array<int>")(to_utf8_bytes(text)),
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Decode each array of token ids into the ``text`` column, replacing any existing column of that name.

    Special tokens are included in the output. A null array decodes to an empty string, null and unknown ids are
    skipped, and invalid UTF-8 (e.g. at the end of a truncated sequence) is replaced with U+FFFD.
    """
    unknown_id = vocabulary.spellings.size
    token_bytes = rows.sparkSession.sparkContext.broadcast(
        RaggedArray.joined([vocabulary.spellings, RaggedArray.of_bytes([b""])])
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = []
        for _, chunk in RaggedArray.of_lists(id_lists).chunks(CHUNK_BYTES // 32):
            in_vocabulary = (chunk.values >= 0) & (chunk.values < unknown_id)
            tokens = token_bytes.value.take(
                np.where(in_vocabulary, chunk.values, unknown_id).astype(np.int64)
            )
            text_bytes = RaggedArray(
                tokens.values, tokens.offsets[chunk.offsets]
            ).as_binary()
            texts += [raw.decode(errors="replace") for raw in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())

    return rows.withColumn(
        text, make_udf(rows.sparkSession, decode_ids, "string")(F.col(ids))
    )
