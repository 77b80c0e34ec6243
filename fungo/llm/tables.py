"""Loaders for the corpus tables in a data directory and the tokenizer used by the built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from fungo.errors import SetupError
from fungo.llm.vocabulary import Vocabulary
from fungo.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SetupError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return Vocabulary.read(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
