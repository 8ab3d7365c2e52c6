"""Pack documents into fixed-length training sequences that each follow the target source mixture.

Each source has a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1995). Every
cycle credits a queue with its quantum, its share of one sequence. The queue emits as many whole tokens
as its credit allows and carries the remainder (its deficit) forward. The output is split into sequences.

After c cycles a queue has emitted floor(c * quantum) tokens, capped at its total. Any task can therefore
compute every queue's deficit at any cycle, and place its own documents exactly where a single scheduler
running over the whole corpus would.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.llm.arrays import (
    sizes_to_bounds,
    extended_schema,
    from_binary,
    segment_ids,
    concat_ranges,
    split_batches_by_size,
    to_binary,
    to_lists,
)
from arenalake.llm.queues import with_queue_offset
from arenalake.llm.shipping import broadcast_with_code
from arenalake.llm.tokenizer import ByteTokenizer
from arenalake.operators.running import BlockedOrder, with_row_number
from arenalake.scratch import materialize, materialize_with_metrics, release

# Credit is a fixed-point integer with this many fractional bits, so all tasks compute the same value.
CREDIT_BITS = 24

_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]
_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, queue_offset long, ids binary"


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Token total and fixed-point quantum of each queue, in round-robin order."""

    totals: np.ndarray
    quanta: np.ndarray

    def sent(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of cycles."""
        whole, fraction = np.divmod(self.quanta[queue], 1 << CREDIT_BITS)
        return np.minimum(
            cycles * whole + (cycles * fraction >> CREDIT_BITS), self.totals[queue]
        )

    def visits(
        self, queues: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents by queue visit, returning document index, start within it, length and output position."""
        rates = self.quanta[queues] / (1 << CREDIT_BITS)
        # Include an extra cycle on each side to allow for rounding in the division.
        first_cycle = np.maximum((offsets / rates).astype(np.int64) - 1, 0)
        cycle_counts = ((offsets + sizes) / rates).astype(np.int64) + 2 - first_cycle
        doc_idx, cycle = segment_ids(cycle_counts), concat_ranges(
            first_cycle, cycle_counts
        )
        begin = np.maximum(self.sent(queues[doc_idx], cycle), offsets[doc_idx])
        end = np.minimum(
            self.sent(queues[doc_idx], cycle + 1), (offsets + sizes)[doc_idx]
        )
        doc_idx, cycle, begin, end = (
            values[begin < end] for values in (doc_idx, cycle, begin, end)
        )
        doc_queue = queues[doc_idx]
        position = begin.copy()
        for queue in range(len(self.totals)):
            position += np.where(
                doc_queue == queue, 0, self.sent(queue, cycle + (queue < doc_queue))
            )
        return doc_idx, begin - offsets[doc_idx], end - begin, position


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    sequence_length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    min_quantum: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `separator_id` and split the tokens into pieces of packed sequences.

    Each piece has a `doc_id` and `source`, a `start` and `length` within the document's `doc_tokens`,
    a `sequence_id` and `offset` within that sequence, and token `ids` as little-endian uint32. Only
    the last sequence can be incomplete. The result does not depend on how the input is partitioned.

    By default each source's share of a sequence equals its share of the corpus. With `weights`, unlisted
    sources have weight 0, and an exhausted source's share is redistributed to the rest. Sources allocated
    fewer than `min_quantum` tokens per sequence share one queue, which bounds the number of queues.

    A null text is treated as empty and yields only the separator. Null is a valid source. Every row is
    packed, including duplicates and rows with a null id; `queue_offset` distinguishes their pieces.
    Each duplicate is shuffled independently within its queue, rather than placed after the original.
    """
    if (
        sequence_length < 1
        or min_quantum < 1
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "sequence_length and min_quantum must be positive, and no weight negative"
        )
    tokenizer = ByteTokenizer(tokenizer_path)
    id_dtype = "<u2" if max(tokenizer.size - 1, separator_id) < 1 << 16 else "<u4"
    id_columns = {
        "row_id": F.monotonically_increasing_id(),
        "writer": F.spark_partition_id(),
    }
    tokenized, metrics = materialize_with_metrics(
        _tokenize_documents(docs, tokenizer, separator_id, id_dtype).withColumns(
            id_columns
        ),
        count=F.count("*"),
    )
    queue_col, schedule = _plan_queues(tokenized, sequence_length, weights, min_quantum)
    offsets = _compute_queue_offsets(
        tokenized.drop("ids").withColumn("queue", queue_col), metrics["count"], seed
    )
    # A left join never broadcasts the tokens, even when duplicates compress them into very small files.
    queued = tokenized.select("row_id", "doc_id", "source", "doc_tokens", "ids").join(
        offsets, "row_id", "left"
    )

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids"):
            yield _split_into_pieces(batch, schedule, sequence_length, id_dtype)

    return queued.mapInArrow(
        split_documents,
        extended_schema(queued.select("doc_id", "source"), _PIECE_SCHEMA),
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return each `sequence_id` with its padded `input_ids` and the `piece_lengths` for attention masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.length").alias("piece_lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )

    def pad_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids"):
            ids, bounds = from_binary(batch["ids"], "<u4")
            starts = np.arange(batch.num_rows + 1) * sequence_length
            padded = np.full(starts[-1], padding_id, np.int32)
            padded[concat_ranges(starts[:-1], np.diff(bounds))] = ids
            yield batch.drop_columns("ids").append_column(
                "input_ids", to_lists(padded, starts)
            )

    return sequences.mapInArrow(
        pad_sequences,
        "sequence_id long, piece_lengths array<long>, input_ids array<int>",
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: ByteTokenizer, separator_id: int, id_dtype: str
) -> DataFrame:
    hashed_docs = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", 1 << 23):
            ids, bounds = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], separator_id).astype(id_dtype)
            sizes = np.diff(bounds) + 1
            metadata = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(sizes)
            )
            yield metadata.append_column("ids", to_binary(ids, sizes_to_bounds(sizes)))

    return hashed_docs.mapInArrow(
        tokenize_batches,
        extended_schema(hashed_docs.drop("text"), "doc_tokens long, ids binary"),
    )


def _plan_queues(
    tokenized: DataFrame,
    sequence_length: int,
    weights: Mapping[str | None, float] | None,
    min_quantum: int,
) -> tuple[Column, RoundRobinSchedule]:
    """Return the queue assignment column and the schedule. Collects at most `sequence_length / min_quantum` rows."""
    weight = (
        F.col("tokens").cast("double")
        if weights is None
        else _lookup_by_source(weights, 0.0)
    )
    sources, metrics = materialize_with_metrics(
        tokenized.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn("weight", weight),
        tokens=F.sum("tokens"),
        weight=F.sum("weight"),
    )
    source_quanta = sources.withColumn(
        "quantum", F.col("weight") * sequence_length / (metrics["weight"] or 1)
    )
    major_sources = sorted(
        source_quanta.filter(F.col("quantum") >= min_quantum).collect(),
        key=lambda row: (row.source is None, row.source),
    )
    totals = [row.tokens for row in major_sources]
    quanta = [row.quantum for row in major_sources]
    totals.append((metrics["tokens"] or 0) - sum(totals))
    quanta.append(max(sequence_length - sum(quanta), 1))
    schedule = RoundRobinSchedule(
        np.array(totals),
        np.ceil(np.array(quanta) * (1 << CREDIT_BITS)).astype(np.int64),
    )
    return (
        _lookup_by_source(
            {row.source: queue for queue, row in enumerate(major_sources)},
            len(major_sources),
        ),
        schedule,
    )


def _compute_queue_offsets(df: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Return the `queue` and `queue_offset` of each materialized `row_id` without shuffling token data.

    Duplicate rows are numbered in blocks by writer partition, so even a very large group of duplicates
    does not become a hot key. The order among duplicates does not affect the result.
    """
    duplicate_order = BlockedOrder(_DOCUMENT_KEY, F.col("writer"), ["row_id"])
    numbered = materialize(with_row_number(df, "copy", duplicate_order).drop("writer"))
    queued = with_queue_offset(
        numbered, "queue", "doc_tokens", [*_DOCUMENT_KEY, "copy"], row_count, seed
    )
    offsets = materialize(queued.select("row_id", "queue", "queue_offset"))
    release(numbered)
    return offsets


def _lookup_by_source(values: Mapping[str | None, float], default: float) -> Column:
    cases = (
        F.when(F.col("source").eqNullSafe(source), value)
        for source, value in values.items()
    )
    return F.coalesce(*cases, F.lit(default))


def _split_into_pieces(
    batch: pa.RecordBatch,
    schedule: RoundRobinSchedule,
    sequence_length: int,
    id_dtype: str,
) -> pa.RecordBatch:
    """Split documents at queue visit boundaries, then at any sequence boundary within a visit."""
    queues, offsets, sizes = (
        batch[name].to_numpy() for name in ("queue", "queue_offset", "doc_tokens")
    )
    doc_idx, start, length, position = schedule.visits(queues, offsets, sizes)
    first_sequence = position // sequence_length
    sequence_counts = (position + length - 1) // sequence_length - first_sequence + 1
    visit_idx = segment_ids(sequence_counts)
    sequence_ids = concat_ranges(first_sequence, sequence_counts)
    begin = np.maximum(position[visit_idx], sequence_ids * sequence_length)
    end = np.minimum(
        (position + length)[visit_idx], (sequence_ids + 1) * sequence_length
    )
    doc_idx = doc_idx[visit_idx]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "source": batch["source"].take(doc_idx),
            "start": (start - position)[visit_idx] + begin,
            "length": end - begin,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids,
            "offset": begin - sequence_ids * sequence_length,
            "queue_offset": offsets[doc_idx],
            "ids": to_binary(
                from_binary(batch["ids"], id_dtype)[0].astype("<u4"),
                sizes_to_bounds(end - begin),
            ),
        }
    )
