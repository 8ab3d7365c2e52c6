"""Near-duplicate detection over word shingles, using SetSketch LSH and exact Jaccard verification.

1. Sketch every document in one scan. Documents with identical shingle sets share one representative.
2. Assign representatives to LSH buckets by banding their register values.
3. Compare each representative with the leader it shares the most buckets with, and with some of that
   leader's other followers. This connects even a very large group of near-duplicates in linear work.
4. Compare all pairs in buckets that still span several components, except within the largest component,
   so no candidate link is missed. In oversized buckets, prune pairs that provably have too much unique
   text to match, such as documents that only share a passage.

All comparisons run in tiles of bounded size. Each tile screens its pairs by their sketches, fetches
the texts for the pairs that pass, and returns no more links than it has documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import ceil_div
from arenalake.llm.arrays import split_batches_by_size, to_binary, to_lists
from arenalake.llm.set_sketch import LEVEL, sketch_sets
from arenalake.llm.shingles import shingle_sets
from arenalake.llm.tiles import BOTH, SimilarityConfig, confirm, screen
from arenalake.operators.graph.components import component_roots
from arenalake.operators.joins import broadcast_if_small, null_safe_join
from arenalake.scratch import materialize, materialize_with_metrics


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each integer `doc_id` with its `n_shingles`, `component_id` and `kept` flag.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `min_percent`. Each
    connected component is identified by its minimum id, and that document is kept. A null or wordless
    text has no shingles and is never linked. Rows with a null id are dropped and duplicate rows are
    collapsed. If an id has several different texts, the one with the smallest hash is used.
    """
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    hashed_docs = hashed_docs.filter(F.col("doc_id").isNotNull())
    sketches = _with_representatives(_build_sketches(hashed_docs, similarity))
    representatives = sketches.filter(
        (F.col("doc_id") == F.col("representative")) & (F.col("n_shingles") > 0)
    )
    members = _bucket_members(representatives, similarity)
    candidates = _candidates(hashed_docs, representatives, members)

    leader_roots = component_roots(
        _links(_leader_tiles(candidates, similarity), candidates, similarity)
    )
    unresolved_tiles = _bucket_tiles(
        _relabel_components(members, leader_roots), candidates, similarity
    )
    bucket_roots = component_roots(_links(unresolved_tiles, candidates, similarity))

    components = sketches.select(
        "doc_id", "n_shingles", F.col("representative").alias("component_id")
    )
    components = _relabel_components(
        _relabel_components(components, leader_roots), bucket_roots
    )
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per id with the size, 128-bit hash and sketch registers of its shingle set."""
    num_registers = similarity.bands * similarity.band_registers

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            shingles, bounds = shingle_sets(batch["text"], similarity.shingle_words)
            levels = sketch_sets(shingles, bounds, num_registers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(bounds),
                    "set_hash": [
                        xxhash.xxh3_128_digest(hashes)
                        for hashes in np.split(shingles, bounds[1:-1])
                    ],
                    "registers": to_binary(
                        levels.ravel(), np.arange(len(bounds)) * num_registers
                    ),
                }
            )

    sketches = docs.mapInArrow(
        sketch_batches,
        "doc_id long, text_hash long, n_shingles long, set_hash binary, registers binary",
    )
    min_by_hash = F.min(F.struct("text_hash", "n_shingles", "set_hash", "registers"))
    return materialize(
        sketches.groupBy("doc_id")
        .agg(min_by_hash.alias("least"))
        .select("doc_id", "least.*")
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add `representative`: the minimum id with the same non-empty shingle set, or the document's own id."""
    non_empty = sketches.filter(F.col("n_shingles") > 0).select("doc_id", "set_hash")
    set_stats = non_empty.groupBy("set_hash").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    is_duplicate = F.col("doc_id") != F.col("first")
    duplicates = null_safe_join(
        non_empty,
        set_stats.filter(F.col("copies") > 1),
        ["set_hash"],
        "inner",
        is_duplicate,
    )
    joined = sketches.join(
        materialize(duplicates.select("doc_id", "first")), "doc_id", "left"
    )
    return joined.withColumn("representative", F.coalesce("first", "doc_id"))


def _bucket_members(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of every multi-document bucket, with the bucket's minimum id as `leader`."""
    band_bytes = similarity.band_registers * LEVEL.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    banded = representatives.select(
        "doc_id",
        "n_shingles",
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("documents"))
        .filter(F.col("documents") > 1)
        .drop("documents")
    )
    members = materialize(null_safe_join(banded, shared_buckets, ["bucket"], "inner"))
    return members.withColumn("component_id", F.col("doc_id"))


def _candidates(
    docs: DataFrame, representatives: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the sketch, text and assigned `leader` (if any) of each document that shares a bucket."""
    # Prefer the leader with the most shared buckets, breaking ties by smallest id.
    leader_priority = F.when(
        F.col("leader") != F.col("doc_id"), F.struct("count", F.bitwise_not("leader"))
    )
    leaders = (
        members.groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(F.max_by("leader", leader_priority).alias("leader"))
    )
    candidate_sketches, metrics = materialize_with_metrics(
        representatives.select("doc_id", "text_hash", "n_shingles", "registers").join(
            leaders, "doc_id"
        ),
        count=F.count("*"),
    )
    candidate_keys = broadcast_if_small(
        candidate_sketches.select("doc_id", "text_hash"), metrics["count"]
    )
    texts = (
        docs.join(candidate_keys, ["doc_id", "text_hash"], "left_semi")
        .groupBy("doc_id")
        .agg(F.first("text").alias("text"))
    )
    return materialize(candidate_sketches.join(texts, "doc_id"))


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = null_safe_join(
        df, roots.withColumnRenamed("node", "component_id"), ["component_id"]
    )
    return joined.withColumn("component_id", F.coalesce("root", "component_id")).drop(
        "root"
    )


def _block_count(
    doc_count: Column, shingle_count: Column, similarity: SimilarityConfig
) -> Column:
    required_blocks = F.greatest(
        ceil_div(doc_count, similarity.block_documents),
        ceil_div(shingle_count, similarity.block_shingles),
    )
    return F.least(required_blocks, doc_count)


def _leader_tiles(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one tile per block of a leader's followers, replicating the leader into each."""
    followers = candidates.filter(F.col("leader").isNotNull()).select(
        "doc_id", "n_shingles", "leader"
    )
    block_counts = followers.groupBy("leader").agg(
        _block_count(F.count("*"), F.sum("n_shingles"), similarity).alias("blocks")
    )
    follower_blocks = null_safe_join(
        followers, block_counts, ["leader"], "inner"
    ).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    leader_blocks = block_counts.withColumns(
        {
            "doc_id": F.col("leader"),
            "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    )
    return follower_blocks.unionByName(leader_blocks, allowMissingColumns=True).select(
        F.xxhash64("leader", "block").alias("tile"),
        F.lit(BOTH).alias("role"),
        F.lit(0).alias("band"),
        "doc_id",
        F.col("doc_id").alias("component_id"),
    )


def _unresolved_buckets(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return buckets with several `party` groups, the largest (`main`), and block counts for it and the rest."""
    main_documents = F.col("main.documents")
    main_shingles = F.col("main.shingles")
    other_documents = F.col("documents") - main_documents
    other_shingles = F.col("shingles") - main_shingles
    return (
        members.groupBy("bucket", "party")
        .agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("documents", "shingles", "party")).alias("main"),
            F.sum("documents").alias("documents"),
            F.sum("shingles").alias("shingles"),
        )
        .filter(other_documents > 0)
        .select(
            "bucket",
            F.col("main.party").alias("main"),
            _block_count(main_documents, main_shingles, similarity).alias(
                "main_blocks"
            ),
            _block_count(other_documents, other_shingles, similarity).alias(
                "other_blocks"
            ),
        )
    )


def _filter_linkable_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose Jaccard upper bound allows a link to another component in their bucket.

    A shingle is private if it occurs in no other component. A pair's intersection contains no private
    shingles, while its union contains all of one document's shingles plus the other's private ones.

    In a linked pair, the document with fewer private shingles also passes the bound when its own private
    count is used for both sides. Documents that fail this check cannot match each other and get a null `party`.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            hashes, bounds = shingle_sets(batch["text"], similarity.shingle_words)
            shingles = to_lists(hashes.view(np.int64), bounds)
            yield batch.drop_columns("text").append_column("shingles", shingles)

    texts = (
        members.select("doc_id", "component_id")
        .distinct()
        .join(candidates.select("doc_id", "text"), "doc_id")
    )
    shingled = materialize(
        texts.mapInArrow(
            shingle_batches, "doc_id long, component_id long, shingles array<long>"
        )
    )
    exploded = shingled.select(
        "doc_id", "component_id", F.explode("shingles").alias("shingle")
    )
    is_common = F.min("component_id") != F.max("component_id")
    common = (
        exploded.groupBy("shingle")
        .agg(is_common.alias("is_common"))
        .filter("is_common")
    )
    counts = (
        null_safe_join(exploded, common, ["shingle"], "left_semi")
        .groupBy("doc_id")
        .count()
        .toDF("doc_id", "common")
    )
    member_stats = materialize(members.join(counts, "doc_id"))
    private_count = F.col("n_shingles") - F.col("common")
    min_private = member_stats.groupBy("bucket").agg(
        F.min(private_count).alias("fewest_private")
    )

    def may_link(other_private_count: Column) -> Column:
        return 100 * F.col("common") >= similarity.min_percent * (
            F.col("n_shingles") + other_private_count
        )

    linkable = null_safe_join(
        member_stats,
        min_private,
        ["bucket"],
        "inner",
        may_link(F.col("fewest_private")),
    )
    return linkable.withColumn(
        "party", F.when(may_link(private_count), F.col("party"))
    ).select(members.columns)


def _bucket_tiles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every pair in a bucket that could still merge two components.

    A `party` is a group of documents that need no comparison with each other, initially a component.
    """
    members = members.withColumn("party", F.col("component_id"))
    is_oversized = F.col("other_blocks") > 1
    plans, metrics = materialize_with_metrics(
        _unresolved_buckets(members, similarity), crowded=F.count_if(is_oversized)
    )
    if not metrics["crowded"]:
        return _build_tiles(members, plans)
    oversized_buckets = plans.filter(is_oversized).select("bucket")
    members_to_prune = materialize(
        null_safe_join(members, oversized_buckets, ["bucket"], "left_semi")
    )
    other_members = null_safe_join(members, oversized_buckets, ["bucket"], "left_anti")
    pruned = materialize(
        other_members.unionByName(
            _filter_linkable_members(members_to_prune, candidates, similarity)
        )
    )
    return _build_tiles(pruned, materialize(_unresolved_buckets(pruned, similarity)))


def _build_tiles(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Build tiles that pair each document outside the main `party` with all others in its bucket."""
    in_main = F.col("party").eqNullSafe(F.col("main"))
    doc_hash = F.xxhash64("doc_id")
    main_block = F.col("other_blocks") + F.pmod(doc_hash, "main_blocks")
    block = F.when(in_main, main_block).otherwise(F.pmod(doc_hash, "other_blocks"))
    num_paired_blocks = F.col("other_blocks") + F.when(in_main, 0).otherwise(
        F.col("main_blocks")
    )
    block_pairs = null_safe_join(members, plans, ["bucket"], "inner").withColumns(
        {
            "block": block,
            "opposite": F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)),
        }
    )
    return block_pairs.select(
        F.xxhash64(
            "bucket", F.least("block", "opposite"), F.greatest("block", "opposite")
        ).alias("tile"),
        (BOTH + F.signum(F.col("block") - F.col("opposite"))).cast("int").alias("role"),
        "band",
        "doc_id",
        "component_id",
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links (`a`, `b`) that merge the components of each tile wherever possible."""
    tile_sketches = tiles.join(
        candidates.select("doc_id", "n_shingles", "registers"), "doc_id"
    )
    screened = (
        tile_sketches.repartition("tile")
        .sortWithinPartitions("tile", "role")
        .mapInArrow(
            partial(screen, similarity=similarity),
            "tile long, doc_id long, component_id long",
        )
    )
    return (
        materialize(screened)
        .join(candidates.select("doc_id", "text"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(confirm, similarity=similarity), "a long, b long")
    )
