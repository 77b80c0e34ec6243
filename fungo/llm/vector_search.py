"""Maximum inner product search using multi-probe LSH, with exact reranking and measured recall.

The buckets of each hash table are partitioned into cells sized to fit one task. Each query is routed to the cells
of the buckets it probes and scored exactly against their vectors; the top results of all tables are then merged.
The probe count is tuned empirically: brute-force search provides ground truth for a sample of the queries, and the
smallest probe count that reaches the target recall on that sample is used.
"""

import logging
import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fungo.functions.arrays import dot
from fungo.functions.draws import shuffle_key
from fungo.llm.multiprobe import SLOT_COLLISION_PROBABILITY, HashTables
from fungo.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges, run_offsets
from fungo.llm.tasks import Batches, make_udf, map_batches, sorted_groups
from fungo.operators.batches import column_to_numpy
from fungo.operators.lookup import join_lookup
from fungo.sources.tables import create_small_df
from fungo.sources.workspace import keeps_only_result, materialize

log = logging.getLogger(__name__)

VALUES_PER_CELL = 2**22
ROWS_PER_BUCKET = 256
MAX_PROBES = 256

_SCORED_AT_ONCE = 2**21
_PROBED_AT_ONCE = 256
_FOUND = "query_id long, vec_id long, score double"


class SearchPlan(NamedTuple):
    """Tuned search parameters. ``recall`` is measured on the sample with ``probes`` buckets per table."""

    tables: HashTables
    probes: int
    recall: float


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    tables: int = 8,
    sample_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``. A query never matches its own id, ties go to the smaller id, and scores are exact in double precision.
    Every query gets ``k`` rows, or all candidates if there are fewer. The hash tables are fitted on at most
    ``sample_rows`` vectors and tuned to ``recall`` on at most ``sample_rows`` queries.

    A row is dropped if its id is null, or if its vector is null, all zeros or contains a null or non-finite value.
    Rows are deduplicated by id, keeping the smallest vector. Short vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can ever be returned.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = materialize(
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    queries = materialize(_clean_vectors(queries))
    embedding = F.col("embedding").cast("array<double>")
    num_rows, width, max_squared_norm = vectors.agg(
        F.count("*"), F.max(F.size(embedding)), F.max(dot(embedding, embedding))
    ).first()
    results_df = create_small_df(vectors.sparkSession, [], _FOUND)
    if not num_rows or queries.isEmpty():
        return _merge_top_k(results_df, k)

    num_hashes = max(
        0, round(math.log(ROWS_PER_BUCKET / num_rows, SLOT_COLLISION_PROBABILITY))
    )
    sample_matrix = _embedding_matrix(_sample(vectors, sample_rows, seed), width)
    hash_tables = HashTables.fit(
        sample_matrix, math.sqrt(max_squared_norm), tables, num_hashes, seed
    )
    num_cells = math.ceil(num_rows * width / VALUES_PER_CELL)
    plan = tune(hash_tables, vectors, _sample(queries, sample_rows, seed), k, recall)
    log.info(
        "%d probes in buckets of %d hashes gave a recall of %.3f.",
        plan.probes,
        plan.tables.hashes,
        plan.recall,
    )
    while True:
        top_k_df = materialize(
            _merge_top_k(_probe(vectors, queries, plan, num_cells, k), k)
        )
        # A query far from all vectors may get fewer than k results. Retry it with coarser buckets.
        completed_df = top_k_df.where(f"rank = {k}").selectExpr("query_id AS vec_id")
        queries = materialize(queries.join(completed_df, "vec_id", "anti"))
        if not plan.tables.hashes or queries.isEmpty():
            return _merge_top_k(results_df, k).union(top_k_df)
        results_df = results_df.unionByName(
            top_k_df.join(
                queries.selectExpr("vec_id AS query_id"), "query_id", "anti"
            ).drop("rank")
        )
        plan = plan._replace(tables=hash_tables.coarser(plan.tables.hashes // 2))


def tune(
    hash_tables: HashTables,
    vectors: DataFrame,
    query_sample: pa.RecordBatch,
    k: int,
    recall: float,
) -> SearchPlan:
    """Choose the finest hash tables, and then the fewest probes, that reach ``recall`` on the query sample."""
    ground_truth = exact_neighbours(vectors, query_sample, k).select(
        "query_id", "vec_id"
    )
    ground_truth = _collect_batch(vectors.join(F.broadcast(ground_truth), "vec_id"))
    width = hash_tables.directions.shape[2] - 1
    query_indices = np.searchsorted(
        column_to_numpy(query_sample, "vec_id"),
        column_to_numpy(ground_truth, "query_id"),
    )
    for num_hashes in range(hash_tables.hashes, 0, -1) if ground_truth.num_rows else ():
        tables = hash_tables.coarser(num_hashes)
        probes, true_buckets = tables.probes(
            _embedding_matrix(query_sample, width), MAX_PROBES
        ), tables.buckets(_embedding_matrix(ground_truth, width))
        hits = np.any(
            [
                probes[query_indices, table] == true_buckets[:, table, None]
                for table in range(tables.tables)
            ],
            axis=0,
        )
        recall_curve = np.maximum.accumulate(hits, axis=1).mean(axis=0)
        if recall_curve[-1] >= recall:
            last_probe = int(np.argmax(recall_curve >= recall))
            return SearchPlan(tables, last_probe + 1, float(recall_curve[last_probe]))
    return SearchPlan(hash_tables.coarser(0), 1, 1.0)


def exact_neighbours(vectors: DataFrame, queries: pa.RecordBatch, k: int) -> DataFrame:
    """Search all valid vectors by brute force for a small batch of queries, as ground truth for recall."""

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            single_bucket_probes = RaggedArray(
                np.zeros(queries.num_rows, np.int64), np.arange(queries.num_rows + 1)
            )
            yield from _BucketIndex(batch, np.zeros(batch.num_rows, np.int64)).search(
                queries, single_bucket_probes, k
            )

    return _merge_top_k(
        map_batches(vectors.hint("rebalance"), search_partition, _FOUND), k
    )


class _BucketIndex:
    """Vectors sorted by bucket, so that all queries probing a bucket are scored in one matrix multiplication."""

    def __init__(self, rows: pa.RecordBatch, buckets: np.ndarray):
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        rows = rows.take(order)
        self.ids = column_to_numpy(rows, "vec_id")
        self.points = _embedding_matrix(
            rows, RaggedArray.of_lists(rows["embedding"]).lengths.max()
        )
        self.radius = np.linalg.norm(self.points, axis=1).max()

    def search(self, queries: pa.RecordBatch, probes: RaggedArray, k: int) -> Batches:
        query_ids = column_to_numpy(queries, "vec_id")
        query_matrix = _embedding_matrix(queries, self.points.shape[1])
        results = []
        for query_idx, rows, scores in self._candidates(query_matrix, probes):
            non_self_mask = self.ids[rows] != query_ids[query_idx]
            rows = rows[non_self_mask]
            scores = scores[non_self_mask]
            if len(rows) > k:
                tolerance = (
                    1e-12 * self.radius * np.linalg.norm(query_matrix[query_idx])
                )
                rows = rows[scores >= np.partition(scores, -k)[-k] - tolerance]
            # Sum from left to right so that a pair scores the same in every cell and equal vectors tie exactly.
            scores = np.cumsum(self.points[rows] * query_matrix[query_idx], axis=1)[
                :, -1
            ]
            top_k = np.lexsort([self.ids[rows], -scores])[:k]
            results.append(
                (
                    np.full(len(top_k), query_ids[query_idx]),
                    self.ids[rows[top_k]],
                    scores[top_k],
                )
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    def _candidates(
        self, query_matrix: np.ndarray, probes: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index, the row indices in its probed buckets, and their inner products with it."""
        bucket_starts = np.searchsorted(self.buckets, probes.values)
        bucket_sizes = (
            np.searchsorted(self.buckets, probes.values, "right") - bucket_starts
        )
        query_indices = probes.owners
        candidate_offsets = lengths_to_offsets(bucket_sizes)[probes.offsets]
        for chunk_start, chunk_end in pairwise(
            run_offsets(candidate_offsets[:-1] // _SCORED_AT_ONCE).tolist()
        ):
            probe_indices = np.arange(
                probes.offsets[chunk_start], probes.offsets[chunk_end]
            )
            probe_indices = probe_indices[bucket_sizes[probe_indices] > 0]
            rows = concat_ranges(
                bucket_starts[probe_indices], bucket_sizes[probe_indices]
            )
            score_offsets = lengths_to_offsets(bucket_sizes[probe_indices])
            scores = np.empty(len(rows))
            bucket_order = np.argsort(bucket_starts[probe_indices])
            for start, end in pairwise(
                run_offsets(bucket_starts[probe_indices[bucket_order]]).tolist()
            ):
                group = bucket_order[start:end]
                bucket = self.points[bucket_starts[probe_indices[group[0]]] :][
                    : bucket_sizes[probe_indices[group[0]]]
                ]
                scores[score_offsets[group, None] + np.arange(len(bucket))] = (
                    query_matrix[query_indices[probe_indices[group]]] @ bucket.T
                )
            for query_idx in range(chunk_start, chunk_end):
                query_slice = slice(
                    candidate_offsets[query_idx] - candidate_offsets[chunk_start],
                    candidate_offsets[query_idx + 1] - candidate_offsets[chunk_start],
                )
                yield query_idx, rows[query_slice], scores[query_slice]


def _probe(
    vectors: DataFrame, queries: DataFrame, plan: SearchPlan, num_cells: int, k: int
) -> DataFrame:
    """Return the top ``k`` candidates per query and probed cell. Each hash table has ``num_cells`` cells."""
    tables = plan.tables
    width = plan.tables.directions.shape[2] - 1

    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        buckets = tables.buckets(
            _embedding_matrix(pa.record_batch({"embedding": embeddings}), width)
        )
        return RaggedArray.of_matrix(buckets).as_lists()

    def route_queries(batches: Batches) -> Batches:
        for batch in (
            b.slice(offset, _PROBED_AT_ONCE)
            for b in batches
            for offset in range(0, b.num_rows, _PROBED_AT_ONCE)
        ):
            probes = tables.probes(_embedding_matrix(batch, width), plan.probes)
            probes = np.take_along_axis(
                probes, np.argsort(probes % num_cells, axis=2), 2
            )
            query_indices, table_indices, _ = np.indices(probes.shape).reshape(3, -1)
            cell_ids = table_indices * num_cells + probes.ravel() % num_cells
            cell_probes = RaggedArray(
                probes.ravel(), run_offsets(query_indices, cell_ids)
            )
            rows = batch.take(query_indices[cell_probes.offsets[:-1]]).append_column(
                "buckets", cell_probes.as_lists()
            )
            yield rows.append_column(
                "cell", pa.array(cell_ids[cell_probes.offsets[:-1]])
            )

    def search_partition(batches: Batches) -> Batches:
        for _, sides in groupby(
            sorted_groups(batches, "cell", "part", "asks"), lambda group: group[0][:2]
        ):
            (_, _, is_query), first_side = next(sides)
            if not is_query:
                rows = pa.concat_batches(list(first_side))
                index = _BucketIndex(rows, RaggedArray.of_lists(rows["buckets"]).values)
                for batch in (
                    batch for _, query_batches in sides for batch in query_batches
                ):
                    yield from index.search(
                        batch, RaggedArray.of_lists(batch["buckets"]), k
                    )

    buckets = make_udf(vectors.sparkSession, hash_vectors, "array<long>")("embedding")
    hashed_df = materialize(vectors.hint("rebalance").withColumn("homes", buckets))
    index_df = hashed_df.select(
        "*", F.posexplode("homes").alias("number", "bucket")
    ).selectExpr(
        "vec_id",
        "embedding",
        "array(bucket) AS buckets",
        f"number * {num_cells}L + pmod(bucket, {num_cells}) AS cell",
    )
    # Handle bucket skew: salt oversized cells by vector id and replicate their queries to every part.
    part_counts_df = index_df.groupBy("cell").agg(
        F.ceil(F.count("*") * width / VALUES_PER_CELL).alias("parts")
    )
    part_counts_df = materialize(part_counts_df)
    index_df = join_lookup(index_df, part_counts_df, ["cell"]).selectExpr(
        "*", "pmod(hash(vec_id), parts) AS part", "false AS asks"
    )
    routed_schema = f"vec_id long, embedding {dict(queries.dtypes)['embedding']}, buckets array<long>, cell long"
    probes_df = join_lookup(
        map_batches(queries.hint("rebalance"), route_queries, routed_schema),
        part_counts_df,
        ["cell"],
    )
    probes_df = probes_df.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part", "true AS asks"
    )
    combined_df = index_df.unionByName(probes_df).repartitionById(
        tables.tables * num_cells, F.expr("int(cell + part)")
    )
    return map_batches(
        combined_df.sortWithinPartitions("cell", "part", "asks"),
        search_partition,
        _FOUND,
    )


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge and deduplicate the candidates of all tables. Each task keeps its top ``k`` ranks before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite_nonzero = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_df = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite_nonzero}"
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(rows: DataFrame, size: int, seed: int) -> pa.RecordBatch:
    return _collect_batch(
        rows.orderBy(shuffle_key(seed, "vectors", "vec_id")).limit(size)
    ).sort_by("vec_id")


def _collect_batch(rows: DataFrame) -> pa.RecordBatch:
    table = rows.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _embedding_matrix(rows: pa.RecordBatch, width: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, truncated or zero-padded to ``width`` columns."""
    embeddings = RaggedArray.of_lists(rows["embedding"])
    embeddings = (
        embeddings.cut(embeddings.offsets[:-1], np.minimum(embeddings.lengths, width))
        if any(embeddings.lengths > width)
        else embeddings
    )
    matrix = np.zeros((embeddings.size, width))
    matrix[np.arange(width) < embeddings.lengths[:, None]] = embeddings.values
    return matrix
