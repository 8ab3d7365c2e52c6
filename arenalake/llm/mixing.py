"""Mix sources to target weights in fixed-length blocks.

Each source's documents are concatenated and split into blocks. Every output shard samples its slot count
per source from a multinomial distribution. A source's n-th slot overall maps to the n-th block of a
pseudorandom permutation that changes each epoch, so no block repeats until all have been used.
Slots and blocks are computed separately and joined on the block index, which avoids hot keys however
large a source is. Only positions are shuffled; `mixed_documents` fetches the text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null
from arenalake.llm.arrays import (
    byte_strings,
    iter_groups,
    segment_ids,
    concat_ranges,
    splitmix64,
    split_batches_by_size,
)
from arenalake.llm.bundles import pack_columns, unpack_columns
from arenalake.llm.queues import with_queue_offset
from arenalake.llm.text import WORD_PATTERN, map_texts
from arenalake.operators.joins import null_safe_join
from arenalake.scratch import materialize, materialize_with_metrics

# Shards are sampled in independent groups, each with an equal share of every source's slots.
_SHARDS_PER_GROUP = 16
_FEISTEL_ROUNDS = 6
DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class ShardLayout:
    """Sharding configuration: tokens per block, approximate blocks per shard, and the random seed."""

    block_length: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


def compute_document_sizes(docs_df: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source`, `text_hash` and `size` in words, materialized for reuse.

    A null text has size 0. Rows are deduplicated on id, source and text. Null ids and sources are treated
    as ordinary key values.
    """
    keyed_df = docs_df.select(
        "doc_id",
        F.col("source").cast("string"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    return materialize(
        map_texts(
            keyed_df,
            lambda texts: {"size": texts.word_counts},
            "size long",
            DOCUMENT_KEY,
        ).distinct()
    )


def cyclic_weights(doc_sizes_df: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` over the sources in code point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.lit([float(value) for value in pattern]), rank % len(pattern))
    return doc_sizes_df.select("source").distinct().withColumn("weight", weight)


def source_targets(
    doc_sizes_df: DataFrame,
    weights_df: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Allocate `fraction` of the total size by weight, returning `source`, `source_size` and `target`.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    A source without a positive weight gets 0, and one with several weights uses the maximum. The
    unpartitioned windows here process only one row per source.
    """
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    saturation_order = Window.orderBy(F.try_divide(cap, weight), "source")
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    # Water-filling: tokens per unit weight if only the preceding sources are capped. The true level is the max.
    level = F.try_divide(
        F.sum("source_size").over(global_window) * fraction
        - zero_if_null(F.sum(cap).over(preceding_window)),
        F.sum(weight).over(global_window)
        - zero_if_null(F.sum(weight).over(preceding_window)),
    )
    target = F.least(cap, weight * F.max("level").over(global_window)).cast("double")
    levels_df = null_safe_join(
        source_sizes_df, source_weights_df, ["source"]
    ).withColumn("level", level)
    return materialize(
        levels_df.select("source", "source_size", target.alias("target"))
    )


def mix(
    doc_sizes_df: DataFrame, targets_df: DataFrame, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Assign document spans to every `slot` of every `shard`.

    A span covers `length` tokens from `start` in its document, at `offset` in its `block`, in a given
    `epoch` of its source. Each source contributes exactly its rounded target; only its last block and last
    slot can be partial. Documents of size 0 produce no spans. The result is deterministic for a given seed,
    regardless of input partitioning.
    """
    if layout.block_length < 1 or layout.shard_blocks < 1:
        raise ValueError("block_length and shard_blocks must be positive")
    within_slot = F.col("offset") < F.col("slot_length")
    spans_df = null_safe_join(
        _assign_blocks(doc_sizes_df, layout),
        _assign_slots(targets_df, layout),
        ["source", "block"],
        "inner",
        within_slot,
    )
    length = F.least("length", F.col("slot_length") - F.col("offset")).alias("length")
    return spans_df.select(
        "shard",
        "slot",
        "epoch",
        "block",
        *DOCUMENT_KEY,
        "size",
        "start",
        length,
        "offset",
    )


def mixed_documents(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return each document once per epoch that samples it, with its text reduced to the sampled words.

    Fully sampled texts are unchanged. Otherwise, non-adjacent spans are joined with newlines. Rows with the
    same document key are deduplicated, keeping the one whose JSON representation sorts first.
    """
    epoch_spans_df = spans_df.groupBy(*DOCUMENT_KEY, "size", "epoch").agg(
        F.when(
            F.sum("length") < F.col("size"),
            F.sort_array(F.collect_list(F.array("start", "length"))),
        ).alias("stretches")
    )
    doc_epochs_df = epoch_spans_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("stretches")).alias("passes")
    )
    join_key = F.struct(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(F.to_json("bundle"))
    )
    # A single non-null key lets the deduplication window and the join share one shuffle.
    joined_df = (
        docs_df.select(F.to_json(join_key).alias("document"), pack_columns(), "text")
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .join(
            doc_epochs_df.select(
                F.to_json(F.struct(*DOCUMENT_KEY)).alias("document"), "passes"
            ),
            "document",
        )
        .select("bundle", "text", F.inline("passes"))
    )

    def extract_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", 1 << 22):
            texts = byte_strings(batch["text"].cast(pa.binary()))
            excerpts = pa.array(
                map(_extract_word_spans, texts, batch["stretches"].to_pylist()),
                pa.binary(),
            )
            yield batch.select(["bundle"]).append_column(
                "text", excerpts.view(pa.string())
            )

    return unpack_columns(
        joined_df.mapInArrow(extract_spans, joined_df.drop("stretches").schema)
    )


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by its key.

    A Feistel network permutes values below the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _assign_blocks(doc_sizes_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return one row for each document and source block that it overlaps."""
    non_empty_df = doc_sizes_df.select(*DOCUMENT_KEY, "size").filter(F.col("size") > 0)
    offsets_df = with_queue_offset(
        non_empty_df, "source", "size", DOCUMENT_KEY, non_empty_df.count(), layout.seed
    )
    length = layout.block_length
    block_indices = F.expr(
        f"sequence(queue_offset div {length}, (queue_offset + size - 1) div {length})"
    )
    block_start = F.col("block") * length
    start = F.greatest("queue_offset", block_start)
    end = F.least(F.col("queue_offset") + F.col("size"), block_start + length)
    return offsets_df.withColumn("block", F.explode(block_indices)).withColumns(
        {
            "start": start - F.col("queue_offset"),
            "length": end - start,
            "offset": start - block_start,
        }
    )


def _assign_slots(targets_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Assign a source and block to every slot of every shard.

    The result is materialized; otherwise Spark would estimate its size from the few source rows and broadcast it.
    """
    length = layout.block_length
    num_draws = F.expr(
        f"wanted div source_size * ((source_size + {length - 1}) div {length})"
        f" + (wanted % source_size + {length - 1}) div {length}"
    )
    sources_df, metrics = materialize_with_metrics(
        targets_df.select(
            "source", "source_size", F.round("target").cast("long").alias("wanted")
        )
        .filter((F.col("wanted") > 0) & (F.col("source_size") > 0))
        .withColumns(
            {"draws": num_draws, "key": F.xxhash64(F.lit(layout.seed), "source")}
        ),
        draws=F.sum("draws"),
    )
    num_groups = max(
        1, -(-(metrics["draws"] or 0) // (layout.shard_blocks * _SHARDS_PER_GROUP))
    )
    shards_per_group = max(
        1, -(-(metrics["draws"] or 0) // (layout.shard_blocks * num_groups))
    )

    def build_draw_offset_sql(group_expr: str) -> str:
        # Offset the rounding per source so that small sources do not all end up in the last group.
        return f"(draws * {group_expr} + pmod(key, {num_groups})) div {num_groups}"

    quotas_df = (
        sources_df.withColumn(
            "shard_group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
        )
        .withColumn("first_draw", F.expr(build_draw_offset_sql("shard_group")))
        .withColumn(
            "quota",
            F.expr(build_draw_offset_sql("(shard_group + 1)")) - F.col("first_draw"),
        )
        .filter(F.col("quota") > 0)
    )

    def sample_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_groups(batches, "shard_group"):
            yield from _sample_shard_slots(group, shards_per_group, layout)

    partitioned_df = quotas_df.repartition(
        num_groups, "shard_group"
    ).sortWithinPartitions("shard_group", "source")
    schema = (
        "shard long, slot long, source string, epoch long, block long, slot_length long"
    )
    return materialize(partitioned_df.mapInArrow(sample_slots, schema))


def _sample_shard_slots(
    quotas: pa.RecordBatch, shards_per_group: int, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Sample the slots of one shard group, exhausting the group's quota for every source."""
    group_id = quotas["shard_group"][0].as_py()
    rng = np.random.default_rng([layout.seed, group_id])
    sizes, targets, keys = (
        quotas[name].to_numpy() for name in ("source_size", "wanted", "key")
    )
    next_draw = quotas["first_draw"].to_numpy().copy()
    remaining_quota = quotas["quota"].to_numpy().copy()
    for shard in range(shards_per_group):
        counts = _capped_multinomial(
            rng, remaining_quota.sum() // (shards_per_group - shard), remaining_quota
        )
        source_indices = segment_ids(counts)
        size = sizes[source_indices]
        epoch, index = np.divmod(
            concat_ranges(next_draw, counts), -(-size // layout.block_length)
        )
        # A partial final block stays last in every epoch, so the token offset of each draw is known.
        remaining_tokens = (
            np.minimum(size, targets[source_indices] - epoch * size)
            - index * layout.block_length
        )
        num_full_blocks = size // layout.block_length
        block = index.copy()
        is_full = index < num_full_blocks
        epoch_keys = splitmix64(keys[source_indices]) + epoch.astype(np.uint64)
        block[is_full] = permute_indices(
            index[is_full], num_full_blocks[is_full], epoch_keys[is_full]
        )
        yield pa.record_batch(
            {
                "shard": np.full(
                    len(source_indices), group_id * shards_per_group + shard
                ),
                "slot": rng.permutation(len(source_indices)),
                "source": quotas["source"].take(source_indices),
                "epoch": epoch,
                "block": block,
                "slot_length": np.minimum(remaining_tokens, layout.block_length),
            }
        )
        next_draw += counts
        remaining_quota -= counts


def _capped_multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to `quotas`, resampling slots that exceed a source's quota."""
    counts = np.zeros_like(quotas)
    while remaining_slots := num_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining_slots, capacity / capacity.sum()), capacity
        )
    return counts


def _extract_word_spans(text: bytes, stretches: list[list[int]] | None) -> bytes:
    """Extract the ascending (first word, word count) spans in `stretches`, or the full text if it is None."""
    if stretches is None:
        return text
    word_offsets = [word.span() for word in re.finditer(WORD_PATTERN.encode(), text)]
    starts = {start for start, _ in stretches}
    ends = {start + length for start, length in stretches}
    merged_spans = zip(sorted(starts - ends), sorted(ends - starts), strict=True)
    return b"\n".join(
        text[word_offsets[start][0] : word_offsets[end - 1][1]]
        for start, end in merged_spans
    )
