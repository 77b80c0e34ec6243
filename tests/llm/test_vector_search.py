from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fungo.llm import vector_search
from fungo.llm.multiprobe import HashTables
from fungo.llm.vector_search import SearchPlan, nearest_neighbours
from fungo.sources.tables import create_small_df
from tests.support import to_pandas


def table(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<float>")


def check_and_compute_recall(neighbours, points, k):
    """Validate scores and ranking against brute force, and return recall@k."""
    points = np.asarray(points, np.float32).astype(float)
    assert neighbours.query_id.unique().tolist() == list(range(0, len(points), 20))
    hits = 0
    for query_id, rows in neighbours.groupby("query_id"):
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.tolist() == scores[rows.vec_id].tolist()
        )
        assert rows.vec_id.tolist() == sorted(set(rows.vec_id), key=ranked_ids.index)
        hits += len(set(ranked_ids[:k]).intersection(rows.vec_id))
    return hits / len(neighbours)


def search(spark, points, k):
    vectors_df = table(spark, enumerate(points.tolist()))
    return to_pandas(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"), k),
        "query_id",
        "rank",
    )


@pytest.mark.parametrize("shape", ["uneven lengths", "clusters and a third copies"])
def test_recall_against_brute_force_over_several_cells(spark, monkeypatch, shape):
    monkeypatch.setattr(vector_search, "VALUES_PER_CELL", 16 * 2100)
    monkeypatch.setattr(vector_search, "ROWS_PER_BUCKET", 64)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 16))
    if shape == "uneven lengths":
        points *= rng.uniform(0.2, 3, (4000, 1))
    else:
        points = (
            3 + rng.normal(size=(30, 16))[rng.integers(30, size=4000)] + 0.3 * points
        )
        points[::3] = 1.2 * points[0]
    assert check_and_compute_recall(search(spark, points, 10), points, 10) >= 0.9


def test_query_with_too_few_candidates_retries_with_coarser_buckets(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_BUCKET", 0.2)
    monkeypatch.setattr(
        vector_search, "tune", lambda hash_family, *_: SearchPlan(hash_family, 1, 0.0)
    )
    points = np.random.default_rng(1).normal(size=(300, 16))
    assert check_and_compute_recall(search(spark, points, 10), points, 10) > 0


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    rng = np.random.default_rng(2)
    tables = HashTables.fit(rng.normal(size=(50, 6)), 5.0, 1, 5, 0)
    query = rng.normal(size=6)
    slots, slot_offsets = np.divmod(
        tables.directions[0, :, :6] @ (query / np.linalg.norm(query))
        + tables.shifts[0],
        1,
    )
    perturbations = np.array(list(product([-1, 0, 1], repeat=5)))
    costs = (
        (perturbations == -1) * slot_offsets**2
        + (perturbations == 1) * (1 - slot_offsets) ** 2
    ).sum(axis=1)
    expected = (
        slots.astype(np.int64) + perturbations[np.argsort(costs)[:40]]
    ) @ tables.salts[0]
    assert tables.probes(query[None], 40)[0, 0].tolist() == expected.tolist()


def test_tables_with_zero_hashes_index_and_probe_a_single_bucket():
    points = np.random.default_rng(3).normal(size=(50, 6))
    tables = HashTables.fit(points, 5.0, 8, 5, 0).coarser(0)
    assert (
        tables.buckets(points).tolist() == [[0]] * 50
        and tables.probes(points, 4).tolist() == [[[0]]] * 50
    )


def test_invalid_vectors_are_excluded_and_ties_break_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    base_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark, [*base_rows, *zip(range(20, 200, 20), invalid_vectors)]
    ).withColumn("score", F.lit("clash"))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), k=20
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert (
        nearest_neighbours(
            vectors_df.where("vec_id = 0"), vectors_df.where("vec_id = 0"), 5
        ).collect()
        == []
    )
