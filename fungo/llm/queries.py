"""Queries that run each operator on a full table in a data directory and return auditable summary columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.llm import (
    bpe,
    near_duplicates,
    packing,
    quality,
    repeated_spans,
    sharding,
    toxicity,
    vector_search,
)
from fungo.llm.tables import load, load_standard_vocabulary
from fungo.llm.tasks import to_utf8_bytes

END_OF_DOCUMENT = 0
GOOD_FROM, TOXIC_FROM = 0.7, 0.5
# Predicates selecting each classifier's held-out set, whose labels are excluded from training for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into power-of-two sequences of up to 1024 tokens, each with a checksum of its token ids."""
    sequences = packing.pack(
        load(spark, data_dir, "documents"), load_standard_vocabulary(), END_OF_DOCUMENT
    )
    return packing.with_checksums(sequences).drop("token_bytes")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, with a checksum of its text."""
    return sharding.shard(load(spark, data_dir, "documents"), shards=8).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    vocabulary = load_standard_vocabulary()
    decoded = bpe.decode(
        bpe.encode(load(spark, data_dir, "documents"), vocabulary),
        vocabulary,
        text="decoded",
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.8 on four-word shingles."""
    return near_duplicates.near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.FactorisationMachine:
    """Train the quality model. Its only metadata feature is log2 of ``n_chars``, to avoid language or source bias."""
    labels = load(spark, data_dir, "labels").where(f"NOT {QUALITY_HELD_OUT}")
    return quality.train_quality(
        load(spark, data_dir, "documents"), labels, metadata=["int(log2(n_chars))"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with 25% of documents held out from training."""
    scored = quality.score_quality(
        load(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select("doc_id", *_prediction_columns(QUALITY_HELD_OUT, GOOD_FROM))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.NgramClassifier:
    labels = load(spark, data_dir, "labels").where(f"NOT {TOXICITY_HELD_OUT}")
    return toxicity.train_toxicity(load(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with 20% of documents held out from training."""
    scored = toxicity.score_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", *_prediction_columns(TOXICITY_HELD_OUT, TOXIC_FROM))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = load(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), k=20
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of at least 200 bytes, and hash the remaining bytes."""
    with_spans = repeated_spans.find_repeats(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return with_spans.select(
        "doc_id",
        F.octet_length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeated_spans.bytes_outside_spans(with_spans), 256).alias(
            "kept_sha256"
        ),
    )


def _prediction_columns(held_out_expr: str, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.expr(held_out_expr).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
