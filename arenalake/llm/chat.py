r"""Tokenize conversations into token ids with a loss mask.

Each turn is rendered as `<turn>role<text>content</turn>`. Role and content are encoded separately, so no
token crosses a boundary, and the three markers are inserted as ids beyond the tokenizer's vocabulary.
Escaping prevents marker injection, even in rendered text: a backslash becomes `\\`, and a control string
such as `</turn>` becomes `<\/turn>`. Removing each escape backslash restores the original.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import floor_div
from arenalake.llm.arrays import (
    sizes_to_bounds,
    extended_schema,
    from_lists,
    chunk_slices,
    concat_ranges,
    to_lists,
)
from arenalake.llm.shipping import broadcast_with_code
from arenalake.llm.tokenizer import ByteTokenizer
from arenalake.operators.joins import null_safe_join
from arenalake.operators.running import (
    BlockedOrder,
    materialize_range_blocks,
    with_preceding_sum,
)
from arenalake.scratch import materialize_with_metrics

# Markers in order of their reserved token ids, which start at the vocabulary size.
MARKERS = ("<turn>", "<text>", "</turn>")

_CHUNK_BYTES = 1 << 20
_SPAN_KEY = ["conv_id", "span"]
_TURN_COLUMNS = ["turn", "role", "text"]


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    learned_roles: Sequence[str] = ("assistant",),
    learn_closing_marker: bool = False,
    part_turns: int = 256,
    crowd_rows: int = 10_000,
) -> DataFrame:
    """Tokenize (`conv_id`, `turn`, `role`, `text`) rows into (`conv_id`, `part`, `input_ids`, `loss_mask`).

    The loss mask covers the content of `learned_roles` and, optionally, their closing marker. Each
    conversation produces one row unless its turn numbers or row count exceed `part_turns`. In that case it
    is split, without truncation, into rows that sort by `part` and are formatted by different tasks. Skewed
    spans, where more than `crowd_rows` rows share a few turn numbers, use a distributed sort that gives the
    same result.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    tokenizer = broadcast_with_code(turns.sparkSession, ByteTokenizer(tokenizer_path))
    parts_df = _split_into_parts(turns, part_turns, crowd_rows)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in chunk_slices(batch["size"].to_numpy(), _CHUNK_BYTES)
            ):
                roles, texts = (
                    chunk["turns"].flatten().field(name) for name in ("role", "text")
                )
                is_learned = pc.is_in(
                    roles, pa.array(learned_roles, roles.type)
                ).to_numpy(zero_copy_only=False)
                ids, mask, offsets = _tokenize_turns(
                    tokenizer.value, roles, texts, is_learned, learn_closing_marker
                )
                offsets = offsets[
                    sizes_to_bounds(chunk["turns"].value_lengths().to_numpy())
                ]
                formatted = chunk.select(["conv_id", "part"]).append_column(
                    "input_ids", to_lists(ids, offsets)
                )
                yield formatted.append_column("loss_mask", to_lists(mask, offsets))

    return parts_df.mapInArrow(
        tokenize_batches,
        extended_schema(
            parts_df.select("conv_id", "part"),
            "input_ids array<int>, loss_mask array<boolean>",
        ),
    )


def decode_conversations(formatted_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each (`conv_id`, `part`) into its `rendered` text and unescaped `turns` and `learned` text."""
    tokenizer = broadcast_with_code(
        formatted_df.sparkSession, ByteTokenizer(tokenizer_path)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["input_ids"].value_lengths().to_numpy()
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in chunk_slices(token_counts, _CHUNK_BYTES)
            ):
                (ids, offsets), (mask, _) = from_lists(chunk["input_ids"]), from_lists(
                    chunk["loss_mask"]
                )
                rows = zip(
                    np.split(ids, offsets[1:-1]),
                    np.split(mask, offsets[1:-1]),
                    strict=True,
                )
                decoded = pa.RecordBatch.from_pylist(
                    [_decode(tokenizer.value, *row) for row in rows]
                )
                yield pa.record_batch(
                    [chunk["conv_id"], chunk["part"], *decoded],
                    ["conv_id", "part", *decoded.column_names],
                )

    schema = extended_schema(
        formatted_df.select("conv_id", "part"),
        "rendered string, turns array<struct<role string, text string>>, learned string",
    )
    return formatted_df.select("conv_id", "part", "input_ids", "loss_mask").mapInArrow(
        decode_batches, schema
    )


def escape(texts: pa.Array, control_strings: Sequence[str]) -> pa.Array:
    """Double every backslash, and insert one after the first character of every control string."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in control_strings:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _split_into_parts(turns: DataFrame, part_turns: int, crowd_rows: int) -> DataFrame:
    """Group turns into rows of at most `part_turns` ordered `turns`, with their `size` in bytes.

    A span is a range of `part_turns` turn numbers within a conversation. Only null or duplicate turn numbers
    can skew a span, and the text of non-skewed spans is shuffled only once.
    """
    turn_number = F.col("turn").cast("long")
    span = F.coalesce(floor_div(turn_number, part_turns), F.lit(np.iinfo(np.int64).max))
    df = turns.select(
        "conv_id",
        span.alias("span"),
        turn_number.alias("turn"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    skewed_keys_df, metrics = materialize_with_metrics(
        df.groupBy(*_SPAN_KEY).count().filter(F.col("count") > crowd_rows),
        spans=F.count("*"),
    )
    if not metrics["spans"]:
        return _collect_turns(_number_turns(df, part_turns))
    regular_df, skewed_df = (
        null_safe_join(df, skewed_keys_df, _SPAN_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _collect_turns(_number_turns(regular_df, part_turns)).union(
        _collect_turns(_number_turns_in_blocks(skewed_df, part_turns))
    )


def _number_turns(df: DataFrame, part_turns: int) -> DataFrame:
    """Add each row's zero-based `position` and part index (`overflow`) within its span."""
    position = (
        F.row_number().over(Window.partitionBy(*_SPAN_KEY).orderBy(*_TURN_COLUMNS)) - 1
    )
    return df.withColumn("position", position).withColumn(
        "overflow", floor_div(F.col("position"), part_turns)
    )


def _number_turns_in_blocks(df: DataFrame, part_turns: int) -> DataFrame:
    """Number turns in spans too large for one task. Duplicate rows are counted, then re-expanded per part."""
    counts_df = df.groupBy(F.struct(*_SPAN_KEY, *_TURN_COLUMNS).alias("row")).agg(
        F.count("*").alias("copies")
    )
    blocks_df = materialize_range_blocks(counts_df, "row").select(
        "row.*", "copies", "block"
    )
    offsets_df = with_preceding_sum(
        blocks_df,
        "first",
        F.col("copies"),
        BlockedOrder(_SPAN_KEY, F.col("block"), _TURN_COLUMNS),
    )
    first = F.col("first")
    last = F.col("first") + F.col("copies") - 1
    part_indices = F.sequence(floor_div(first, part_turns), floor_div(last, part_turns))
    part_start = F.col("overflow") * part_turns
    positions = F.sequence(
        F.greatest(first, part_start), F.least(last, part_start + part_turns - 1)
    )
    return (
        offsets_df.withColumn("overflow", F.explode(part_indices))
        .repartition(*_SPAN_KEY, "overflow")
        .withColumn("position", F.explode(positions))
    )


def _collect_turns(numbered_df: DataFrame) -> DataFrame:
    return (
        numbered_df.groupBy(*_SPAN_KEY, "overflow")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
                "turns"
            ),
            F.sum(F.octet_length("text")).alias("size"),
        )
        .select("conv_id", F.struct("span", "overflow").alias("part"), "turns", "size")
    )


def _tokenize_turns(
    tokenizer: ByteTokenizer,
    roles: pa.Array,
    texts: pa.Array,
    is_learned: np.ndarray,
    learn_closing_marker: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids and loss mask of consecutive turns, plus the turn offsets."""
    control_strings = [*MARKERS, *tokenizer.special_strings]
    role_ids, role_offsets = tokenizer.encode(escape(roles, control_strings))
    text_ids, text_offsets = tokenizer.encode(escape(texts, control_strings))
    role_sizes = np.diff(role_offsets)
    text_sizes = np.diff(text_offsets)
    offsets = sizes_to_bounds(role_sizes + text_sizes + len(MARKERS))
    opening_pos = offsets[:-1]
    separator_pos = offsets[:-1] + 1 + role_sizes
    closing_pos = offsets[1:] - 1
    ids = np.empty(offsets[-1], np.int32)
    for marker_id, positions in enumerate(
        (opening_pos, separator_pos, closing_pos), tokenizer.size
    ):
        ids[positions] = marker_id
    ids[concat_ranges(opening_pos + 1, role_sizes)] = role_ids
    ids[concat_ranges(separator_pos + 1, text_sizes)] = text_ids
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[separator_pos[is_learned] + 1] += 1
    mask_deltas[closing_pos[is_learned] + learn_closing_marker] -= 1
    return ids, mask_deltas.cumsum()[:-1] > 0, offsets


def _decode(tokenizer: ByteTokenizer, ids: np.ndarray, mask: np.ndarray) -> dict:
    """Decode one formatted row into its rendered text, its turns and the text covered by the loss mask."""
    marker_positions = np.flatnonzero(ids >= tokenizer.size)
    rendered, segments, learned = [], [], []
    for start, end in zip(
        marker_positions, [*marker_positions[1:], len(ids)], strict=True
    ):
        marker = MARKERS[ids[start] - tokenizer.size]
        content_ids = ids[start + 1 : end]
        content_mask = mask[start + 1 : end]
        escaped = tokenizer.decode(content_ids)
        rendered += [marker, escaped]
        segments.append(unescape(escaped))
        learned += [
            marker if mask[start] else "",
            unescape(
                escaped
                if content_mask.all()
                else tokenizer.decode(content_ids[content_mask])
            ),
        ]
    turns = [
        {"role": role, "text": text}
        for role, text in zip(segments[0::3], segments[1::3], strict=True)
    ]
    return {"rendered": "".join(rendered), "turns": turns, "learned": "".join(learned)}
