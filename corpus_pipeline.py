"""From raw documents to training sequences: drop junk, toxic texts and near duplicates, cut repeats, and pack.

Each stage takes the session, the previous stage's output, and the data directory. The classifiers are trained on that
directory's ``documents`` and ``labels`` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.llm import near_duplicates, packing, quality, repeated_spans, toxicity
from fungo.llm.queries import (
    END_OF_DOCUMENT,
    GOOD_FROM,
    TOXIC_FROM,
    quality_model,
    toxicity_model,
)
from fungo.llm.tables import load, load_standard_vocabulary
from fungo.llm.tasks import unique_column_name
from fungo.session import build_session
from fungo.sources.workspace import keeps_only_result, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7. Null text is scored as an empty string."""
    score_col = unique_column_name(docs, "score")
    return (
        quality.score_quality(docs, quality_model(spark, sf_dir), score_col)
        .where(F.col(score_col) >= GOOD_FROM)
        .drop(score_col)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Null text is scored as an empty string."""
    score_col = unique_column_name(docs, "score")
    scored_df = toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir), score_col)
    return scored_df.where(F.col(score_col) < TOXIC_FROM).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles, keeping the first document of each cluster.

    Documents with no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and recompute ``n_chars``. Documents left empty are kept."""
    return repeated_spans.remove_repeats(docs, min_bytes=200).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences with power-of-two lengths of up to 1024 tokens, including their ids.

    Empty or null text becomes a single end-of-document token.
    """
    return packing.with_checksums(
        packing.pack(docs, load_standard_vocabulary(), END_OF_DOCUMENT)
    )


PIPELINE_STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeats),
    ("packing", pack_sequences),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_folder",
        help="new folder for the sequences, with a subfolder for each length",
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        packing.write_buckets(run(spark, args.data_folder), args.output_folder)


if __name__ == "__main__":
    main()
