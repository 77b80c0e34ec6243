"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fungo.sources.tables import create_small_df

_SYLLABLES = "an be ço de el fa gö hi in ju ka lo mé nu or pi re st".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "one",
    "It's they're we'll I'd I'm you've don't 'tis 'S !'s ''s\n's",
    "tabs\t\tand  spaces   \r\n no-break  wide　 end  ",
    "naïve café ½ ٣ 日本語 😀👍🏽 é \x00\x1c\x85",
    "a<|endoftext|>b <|endoftext|><|endoftext|> 's<|endoftext|",
    "=" * 3000 + "a" * 3001,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 40) -> str:
    """Generate text from random pseudo-words, split into sentences and lines."""
    rng = random.Random(seed)
    parts, at_sentence_boundary = [], True
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = position % words_per_line == 0 or rng.random() < 0.08
        parts.append(
            word
            + "." * at_sentence_boundary
            + (" " if position % words_per_line else "\n")
        )
    return "".join(parts).rstrip()


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return create_small_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    ).repartition(3)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
