"""Approximate nearest neighbours by inner product, using cross-polytope LSH and exact reranking.

The number of buckets grows with the corpus. The number of probes per query is tuned on a sample of the
queries, with ground truth from one brute-force scan. Queries and vectors are then grouped by bucket, one
hash table at a time, so only one shuffled copy of the vectors is on disk regardless of the table count.
Each query's score threshold carries over between tables, and only candidates that reach it are returned.

Duplicate vectors are capped at the number that can affect the result, and buckets that are still
oversized are split into tiles, which bounds the number of vectors a task holds.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import ceil_div
from arenalake.llm.arrays import (
    iter_groups,
    from_binary,
    from_lists,
    segment_ids,
    concat_ranges,
    run_bounds,
    to_binary,
    to_lists,
)
from arenalake.llm.cross_polytope import HashFamily
from arenalake.operators.joins import MAX_BROADCAST_KEYS, null_safe_join
from arenalake.scratch import materialize, materialize_with_metrics, release
from arenalake.session import fallback_settings

log = logging.getLogger(__name__)

_MIN_BITS = 6
_CELLS_PER_CHUNK = 1 << 18
_SCORED_SCHEMA = "query_id long, vec_id long, score double"
# Every step materializes its output, so its shuffle files can be cleaned up afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Index:
    """LSH index holding each valid `vec_id`, its binary `vector` and its `buckets`, one per hash table."""

    rows: DataFrame
    family: HashFamily


@dataclass(frozen=True)
class ProbeTuningResult:
    """The number of buckets to probe per table and the recall it achieved on the sample."""

    probes: int
    recall: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the smallest vector.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid_vectors = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, tables: int = 8, bucket_rows: int = 256, seed: int = 0
) -> Index:
    """Hash all valid vectors into buckets of about `bucket_rows` rows. Shorter vectors are zero-padded."""
    if tables < 1 or bucket_rows < 1:
        raise ValueError("tables and bucket_rows must be positive")
    with fallback_settings(vectors.sparkSession, _SHUFFLE_CLEANUP_CONF):
        valid_vectors, metrics = materialize_with_metrics(
            filter_valid_vectors(vectors),
            count=F.count("*"),
            dimension=F.max(F.size("embedding")),
        )
    bits = max((metrics["count"] // bucket_rows).bit_length() - 1, _MIN_BITS)
    family = HashFamily(metrics["dimension"] or 1, bits, tables, seed)
    index = Index(materialize(_hash_vectors(valid_vectors, family, probes=1)), family)
    release(valid_vectors)
    return index


def tune_probes(
    index: Index,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_queries: int = 200,
) -> ProbeTuningResult:
    """Find the minimum probe count whose recall@k reaches `target_recall` on a sample of the queries."""
    distinct_queries = (
        filter_valid_vectors(queries)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"))
    )
    sample = (
        distinct_queries.orderBy(F.xxhash64("vec_id"))
        .limit(sample_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    family = index.family
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _pad_embeddings(
        sample["embedding"].combine_chunks(), family.dimension
    )
    ground_truth = _top_k_per_query(
        _brute_force_search(index, query_ids, query_vectors, k + 1).filter(
            "query_id != vec_id"
        ),
        k,
    )
    # Safe to broadcast: the ground truth has at most `sample_queries * k` rows.
    true_neighbours = (
        index.rows.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "buckets")
        .toArrow()
    )
    if not true_neighbours.num_rows:
        return ProbeTuningResult(1, 1.0)
    query_idx = np.searchsorted(query_ids, true_neighbours["query_id"].to_numpy())
    neighbour_buckets = np.array(true_neighbours["buckets"].to_pylist()) % (
        1 << family.bits
    )
    max_probes, probes = 4, np.inf
    while probes > max_probes:
        max_probes *= 4
        required_probes = _probes_needed(
            family, query_vectors, query_idx, neighbour_buckets, max_probes
        )
        probes = np.quantile(required_probes, target_recall, method="higher")
    result = ProbeTuningResult(int(probes), float(np.mean(required_probes <= probes)))
    log.info(
        "%d of %d buckets give a recall of %.3f",
        result.probes,
        1 << family.bits,
        result.recall,
    )
    return result


def search(
    index: Index, queries: DataFrame, k: int, probes: int, tile_rows: int = 4096
) -> DataFrame:
    """Return the top `k` neighbours of each valid query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision inner product, with ties broken by smallest id. The indexed row
    with the query's own id is excluded. Queries with fewer than `k` results are retried with more probes
    until they have `k` or the index is exhausted. The result is empty if no query or no vector is valid.
    """
    if min(k, probes, tile_rows) < 1:
        raise ValueError("k, probes and tile_rows must be positive")
    # Ties are broken by smallest id, so only a vector's first k + 1 copies can rank in any top k + 1.
    pruned_index = Index(_limit_duplicate_vectors(index.rows, k + 1), index.family)
    valid_queries = materialize(filter_valid_vectors(queries))
    distinct_queries = materialize(
        valid_queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )

    def find_neighbours(pending: DataFrame, probes: int) -> DataFrame:
        top_k = _probe_tables(pruned_index, pending, k + 1, probes, tile_rows)
        completed = top_k.filter(F.col("rank") == k + 1).select("query_id")
        remaining = materialize(
            pending.join(completed.toDF("vec_id"), "vec_id", "left_anti")
        )
        if probes >= 1 << index.family.bits or remaining.isEmpty():
            return top_k
        return top_k.join(completed, "query_id", "left_semi").unionByName(
            find_neighbours(remaining, probes * 8)
        )

    with fallback_settings(queries.sparkSession, _SHUFFLE_CLEANUP_CONF):
        neighbours = find_neighbours(distinct_queries, probes).select(
            F.col("query_id").alias("asked_as"), "vec_id", "score"
        )
    id_mapping = null_safe_join(
        valid_queries,
        distinct_queries.withColumnRenamed("vec_id", "asked_as"),
        ["embedding"],
        "inner",
    )
    results = null_safe_join(
        id_mapping.selectExpr("vec_id AS query_id", "asked_as"),
        neighbours,
        ["asked_as"],
        "inner",
    )
    return _top_k_per_query(results.filter("query_id != vec_id"), k)


def _probes_needed(
    family: HashFamily,
    query_vectors: np.ndarray,
    query: np.ndarray,
    neighbour_buckets: np.ndarray,
    max_probes: int,
) -> np.ndarray:
    """Return the probe count at which each neighbour is found by its `query`, or infinity if over `max_probes`."""
    required_probes = np.full(len(query), np.inf)
    chunk_size = max(1, _CELLS_PER_CHUNK // max_probes)
    for table, start in product(
        range(family.tables), range(0, len(query_vectors), chunk_size)
    ):
        for query_idx, probed in enumerate(
            family.probes(query_vectors[start : start + chunk_size], table, max_probes),
            start,
        ):
            neighbour_idx = np.flatnonzero(query == query_idx)
            hits, probe_idx = np.nonzero(
                neighbour_buckets[neighbour_idx, table, None] == probed
            )
            required_probes[neighbour_idx[hits]] = np.minimum(
                required_probes[neighbour_idx[hits]], probe_idx + 1
            )
    return required_probes


def _pad_embeddings(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to `dimension`."""
    values, bounds = from_lists(embeddings)
    sizes = np.diff(bounds)
    if (sizes == dimension).all():
        return values.astype(float).reshape(-1, dimension)
    matrix = np.zeros((len(sizes), max(dimension, sizes.max())))
    matrix[segment_ids(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = values
    return matrix[:, :dimension]


def _hash_vectors(df: DataFrame, family: HashFamily, probes: int) -> DataFrame:
    """Return each `vec_id` with its `vector` and top `probes` buckets per table, using globally unique bucket ids.

    Vectors are serialized to binary in their original precision, so Spark moves them as opaque bytes.
    """
    chunk_size = max(1, _CELLS_PER_CHUNK // max(4 * probes, family.dimension))
    dtype = "<f4" if dict(df.dtypes)["embedding"] == "array<float>" else "<f8"

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[start : start + chunk_size]
                for start in range(0, batch.num_rows, chunk_size)
            ):
                vectors, bounds = _pad_embeddings(
                    chunk["embedding"], family.dimension
                ), np.arange(len(chunk) + 1)
                table_buckets = [
                    family.probes(vectors, table, probes)
                    for table in range(family.tables)
                ]
                buckets = np.hstack(
                    [
                        ids + (table << family.bits)
                        for table, ids in enumerate(table_buckets)
                    ]
                )
                yield pa.record_batch(
                    {
                        "vec_id": chunk["vec_id"],
                        "vector": to_binary(
                            vectors.astype(dtype).ravel(), bounds * family.dimension
                        ),
                        "buckets": to_lists(buckets.ravel(), bounds * buckets.shape[1]),
                    }
                )

    schema = "vec_id long, vector binary, buckets array<long>"
    return df.select("vec_id", "embedding").mapInArrow(assign_buckets, schema)


def _ids_and_vectors(
    batch: pa.RecordBatch, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-empty batch of `_hash_vectors` output into ids and float64 vectors."""
    data, bounds = from_binary(batch["vector"])
    components = data.view(f"<f{bounds[1] // dimension}")
    return batch["vec_id"].to_numpy(), components.astype(float).reshape(-1, dimension)


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. Only digests are shuffled to find the excess rows."""
    with_digest = df.withColumn("digest", F.md5("vector"))
    copy_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    numbered = with_digest.select(
        "digest", F.col("vec_id").alias("first_surplus"), copy_number.alias("copy")
    )
    cutoffs = materialize(numbered.filter(F.col("copy") == max_copies + 1))
    is_surplus = F.col("vec_id") >= F.col("first_surplus")
    return null_safe_join(
        with_digest, cutoffs, ["digest"], "left_anti", is_surplus
    ).drop("digest")


def _probe_tables(
    index: Index, queries: DataFrame, k: int, probes: int, tile_rows: int
) -> DataFrame:
    """Return the top `k` vectors in each query's probed buckets, processing one hash table at a time."""
    family = index.family
    hashed_queries = materialize(_hash_vectors(queries, family, probes))
    plan = _plan_tiles(_bucket_entries(index.rows, hashed_queries), tile_rows)
    top_k = None
    # If every bucket is probed, a single table covers all vectors.
    for table in range(family.tables if probes < 1 << family.bits else 1):
        entries = _bucket_entries(
            index.rows, _with_score_thresholds(hashed_queries, top_k, k)
        )
        table_entries = entries.filter(F.shiftright("bucket", family.bits) == table)
        scored = _rerank(_build_tiles(table_entries, plan), family.dimension, k)
        if top_k is not None:
            scored = scored.unionByName(top_k.drop("rank"))
        previous_top_k = top_k
        top_k = materialize(_top_k_per_query(scored, k))
        if previous_top_k is not None:
            release(previous_top_k)
    release(hashed_queries, plan.parts)
    return top_k


def _with_score_thresholds(
    hashed_queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add `floor`: each query's `k`-th best score so far, or null if it has fewer than `k` results."""
    if top_k is None:
        return hashed_queries.withColumn("floor", F.lit(None).cast("double"))
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return hashed_queries.join(thresholds, "vec_id", "left")


def _bucket_entries(indexed_vectors: DataFrame, hashed_queries: DataFrame) -> DataFrame:
    """Union the indexed vectors and queries, then explode each into one row per `bucket`."""
    combined = indexed_vectors.withColumn("is_query", F.lit(False)).unionByName(
        hashed_queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    return combined.withColumn("bucket", F.explode("buckets")).drop("buckets")


@dataclass(frozen=True)
class _TilePlan:
    """Query and vector split counts (`parts`) per bucket, for all relevant buckets or only oversized ones."""

    parts: DataFrame
    lists_all: bool


def _plan_tiles(entries: DataFrame, tile_rows: int) -> _TilePlan:
    """List all buckets with both queries and vectors if broadcastable, so other vectors skip the shuffle.

    Otherwise list only the oversized buckets, since joining to the full list would need an extra shuffle.
    """
    split_counts, metrics = materialize_with_metrics(
        entries.groupBy("bucket")
        .agg(
            ceil_div(F.count_if("is_query"), tile_rows).alias("query_parts"),
            ceil_div(F.count_if(~F.col("is_query")), tile_rows).alias("vector_parts"),
        )
        .filter(F.least("query_parts", "vector_parts") > 0),
        buckets=F.count("*"),
    )
    if metrics["buckets"] <= MAX_BROADCAST_KEYS:
        return _TilePlan(split_counts, lists_all=True)
    oversized_buckets = materialize(
        split_counts.filter(F.greatest("query_parts", "vector_parts") > 1)
    )
    release(split_counts)
    return _TilePlan(oversized_buckets, lists_all=False)


def _build_tiles(entries: DataFrame, plan: _TilePlan) -> DataFrame:
    """Assign vectors and queries to tiles. Oversized buckets get one `tile` per pair of query and vector splits."""

    def select_by_side(query_col: str, vector_col: str) -> Column:
        return F.when(F.col("is_query"), F.col(query_col)).otherwise(F.col(vector_col))

    if plan.lists_all:
        with_splits = entries.join(F.broadcast(plan.parts), "bucket")
    else:
        with_splits = null_safe_join(entries, plan.parts, ["bucket"]).fillna(
            1, ["query_parts", "vector_parts"]
        )
    replicated = with_splits.withColumns(
        {
            "own": F.pmod(
                F.xxhash64("vec_id"), select_by_side("query_parts", "vector_parts")
            ),
            "opposite": F.explode(
                F.sequence(F.lit(0), select_by_side("vector_parts", "query_parts") - 1)
            ),
        }
    )
    tile = F.xxhash64(
        "bucket", select_by_side("own", "opposite"), select_by_side("opposite", "own")
    )
    return replicated.select(
        tile.alias("tile"), "is_query", "vec_id", "vector", "floor"
    )


def _rerank(tiles: DataFrame, dimension: int, k: int) -> DataFrame:
    """Return each query's top `k` vectors per tile, keeping those that reach its score threshold."""

    def rerank_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, "tile"):
            queries = tile.filter(tile["is_query"])
            candidates = tile.filter(pc.invert(tile["is_query"]))
            if queries.num_rows and candidates.num_rows:
                thresholds = queries["floor"].fill_null(-np.inf).to_numpy()
                yield from _top_scores(
                    *_ids_and_vectors(queries, dimension),
                    thresholds,
                    *_ids_and_vectors(candidates, dimension),
                    k,
                )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(rerank_batches, _SCORED_SCHEMA)
    )


def _brute_force_search(
    index: Index, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Return each query's top `k` vectors from every batch of the index. Intended for small query sets."""
    dimension = index.family.dimension
    thresholds = np.full(len(queries), -np.inf)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _top_scores(
                query_ids, queries, thresholds, *_ids_and_vectors(batch, dimension), k
            )

    return index.rows.select("vec_id", "vector").mapInArrow(
        score_batches, _SCORED_SCHEMA
    )


def _top_scores(
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` vectors, dropping those below its threshold by more than rounding error.

    The matrix product is only used to shortlist candidates, because its rounding depends on row position.
    The shortlist is rescored term by term so that a pair gets an identical score in every tile.
    """
    chunk_size = max(1, _CELLS_PER_CHUNK // len(ids))
    effective_k = min(k, len(ids))
    for start in range(0, len(queries), chunk_size):
        query_chunk = queries[start : start + chunk_size]
        approx_scores = query_chunk @ vectors.T
        tolerance = 1e-12 * np.abs(query_chunk).sum(axis=1) * np.abs(vectors).max()
        cutoff = np.maximum(
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k],
            thresholds[start : start + chunk_size],
        )
        query_idx, vec_idx = np.nonzero(approx_scores >= (cutoff - tolerance)[:, None])
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(
            query_chunk.T, vectors.T, strict=True
        ):
            scores += query_component[query_idx] * vector_component[vec_idx]
        bounds = run_bounds(query_idx)
        top_idx = np.lexsort((ids[vec_idx], -scores, query_idx))[
            concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[start + query_idx[top_idx]],
                "vec_id": ids[vec_idx[top_idx]],
                "score": scores[top_idx],
            }
        )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct vectors per query. Spark also applies the limit before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()
