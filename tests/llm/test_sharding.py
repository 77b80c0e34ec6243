import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fungo.llm.sharding import shard, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_workers,
)
from tests.support import to_pandas


def collect_and_check_shards(docs_df, n_shards, **options):
    """Return rows sorted by shard and slot, asserting that this matches key order and slots are contiguous."""
    rows = shard(docs_df, n_shards, **options).withColumn(
        "digest", F.expr("xxhash64(0, coalesce(text, ''))")
    )
    assert not uses_python_workers(rows)
    rows = to_pandas(rows, "shard", "slot")
    assert (
        rows.digest.is_monotonic_increasing
        and (rows.slot == rows.groupby("shard").cumcount()).all()
    )
    assert rows["size"].tolist() == [
        len((text or "").encode()) + 1 for text in rows.text
    ]
    return rows


def compute_boundary_errors(rows, n_shards):
    target_size = rows["size"].sum() / n_shards
    return np.abs(
        rows.groupby("shard")["size"].sum().cumsum() / target_size
        - np.arange(1, n_shards + 1)
    )


def test_zero_tolerance_splits_at_nearest_row_boundaries(spark):
    rows = collect_and_check_shards(
        create_documents_df(
            spark, [generate_text(seed, seed % 50) for seed in range(900)]
        ),
        3,
        tolerance=0,
    )
    end_offsets = rows["size"].cumsum().to_numpy()
    expected_boundaries = [
        np.abs(end_offsets - end_offsets[-1] * index / 3).argmin() + 1
        for index in (1, 2, 3)
    ]
    assert rows.groupby("shard").size().cumsum().tolist() == expected_boundaries


def test_duplicates_share_a_shard_unless_their_size_exceeds_tolerance(spark):
    hot_text = generate_text(0, 10)
    rows = collect_and_check_shards(
        create_documents_df(
            spark,
            [hot_text] * 2000 + [generate_text(1 + n % 1000, 10) for n in range(3000)],
        ),
        8,
        tolerance=0.01,
    )
    assert len(rows) == 5000 and compute_boundary_errors(rows, 8).max() <= 0.01
    shards_per_text = rows.groupby("text").shard.nunique()
    assert shards_per_text[hot_text] >= 3 and shards_per_text.drop(hot_text).max() == 1


def test_shard_layout_is_independent_of_partitioning(spark, monkeypatch):
    docs_df = create_documents_df(
        spark, [generate_text(seed, 12) for seed in range(400)]
    )
    baseline = collect_and_check_shards(docs_df, 2)
    monkeypatch.setattr("fungo.llm.sharding.shuffle_partitions", lambda _: 14)
    assert baseline.equals(collect_and_check_shards(docs_df.repartition(5), 2))


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(
        shard(
            create_documents_df(spark, [generate_text(seed, 5) for seed in range(100)]),
            2,
        ),
        str(tmp_path / "out"),
    )
    shards = [
        pd.concat(
            map(pd.read_parquet, sorted(tmp_path.glob(f"out/shard={n}/*.parquet")))
        )
        for n in (0, 1)
    ]
    assert sum(map(len, shards)) == 100 and all(
        rows.slot.tolist() == list(range(len(rows))) for rows in shards
    )


def test_all_edge_case_rows_are_assigned_to_shards(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id", generate_text(0, 100_000)]
    docs_df = create_documents_df(
        spark,
        texts,
        [*range(len(EDGE_CASE_TEXTS)), -(2**63), -(2**63), None, 2**63 - 1],
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("clash") for name in ("size", "shard", "sort_key", "sort_range")}
    )
    rows = collect_and_check_shards(docs_df, 8)
    assert len(rows) == len(texts) and rows.shard.between(0, 7).all()
    assert (rows.sort_key == "clash").all() and (rows.sort_range == "clash").all()
    assert collect_and_check_shards(docs_df.limit(0), 8).empty
