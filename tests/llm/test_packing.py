"""Tests that packing preserves all tokens, fills sequences and matches serial deficit round-robin."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arenalake.llm import queries, tokenizer
from arenalake.llm.packing import (
    CREDIT_BITS,
    RoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from arenalake.llm.tokenizer import ByteTokenizer, resolve_tokenizer_path
from tests.comparing import assert_same_rows, collect_dicts, read_input_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose

SEPARATOR = 1
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "a",
    "Z",
    "é",
    "😀",
    "'s",
    "'",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_tokenizer(tokenizer_path):
    return ByteTokenizer(tokenizer_path)


def generate_corpus(sources, max_words=80):
    rng = random.Random(1)
    return [
        (doc_id, prose(rng, rng.randint(1, max_words)), source)
        for doc_id, source in enumerate(sources)
    ]


def validate_and_group_sequences(pieces, sequence_length):
    """Group pieces by sequence, asserting they are contiguous and fill all but the last sequence."""
    sequences, position = defaultdict(list), 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
        sequences[piece["sequence_id"]].append(piece)
    return list(sequences.values())


def count_tokens_by_source(pieces):
    return sum(
        (Counter({piece["source"]: piece["length"]}) for piece in pieces), Counter()
    )


@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(byte_tokenizer, token_ids, texts):
    ids, bounds = byte_tokenizer.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        token_ids(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(
    byte_tokenizer, token_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 30)
    for _, text, _ in generate_corpus("a" * 10):
        assert byte_tokenizer.encode(pa.array([text]))[0].tolist() == token_ids(text)


def test_invalid_utf8_is_encoded_as_replacement_characters(byte_tokenizer, token_ids):
    # These inputs intentionally include invalid UTF-8.
    texts = [b"good \xff\xfe bad \xe2\x82 cut", b"\xc3", b"good bad"]
    ids, bounds = byte_tokenizer.encode(pa.array(texts, pa.binary()))
    expected = [token_ids(text.decode(errors="replace")) for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


@given(
    st.lists(st.tuples(st.integers(1, 200), st.floats(0.3, 40)), min_size=1, max_size=6)
)
@settings(deadline=None)
def test_closed_form_schedule_matches_iterative_deficit_round_robin(queues):
    totals = np.array([total for total, _ in queues])
    quanta = np.array([int(quantum * (1 << CREDIT_BITS)) for _, quantum in queues])
    sent = [0] * len(queues)
    deficits = [0] * len(queues)
    expected = []
    while sum(sent) < totals.sum():
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            if tokens := min(
                deficits[queue] >> CREDIT_BITS, totals[queue] - sent[queue]
            ):
                expected.append((queue, sent[queue], tokens, sum(sent)))
                deficits[queue] -= tokens << CREDIT_BITS
                sent[queue] += tokens
    visits = RoundRobinSchedule(totals, quanta).visits(
        np.arange(len(queues)), np.zeros_like(totals), totals
    )
    assert list(zip(*visits)) == sorted(expected)


def test_packing_round_trips_edge_case_and_duplicate_rows(
    spark, tokenizer_path, token_ids
):
    rows = generate_corpus(
        ["big", "big", None, "big", "mid"] * 12 + [f"rare{n}" for n in range(9)]
    )
    rows += [(100 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[0],
        (None, "no id", None),
    ]
    packed_df = pack_documents(
        make_documents(spark, rows), tokenizer_path, SEPARATOR, sequence_length=256
    )
    pieces = collect_dicts(packed_df)
    inputs = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df, 0, 256))
    }
    for sequence_id, sequence in enumerate(validate_and_group_sequences(pieces, 256)):
        assert inputs[sequence_id]["piece_lengths"] == [
            piece["length"] for piece in sequence
        ]
        assert len(inputs[sequence_id]["input_ids"]) == 256
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = restored[piece["doc_id"], piece["queue_offset"]]
        assert piece["start"] == len(ids)
        ids += inputs[piece["sequence_id"]]["input_ids"][
            piece["offset"] : piece["offset"] + piece["length"]
        ]
    expected = [(doc_id, [*token_ids(text), SEPARATOR]) for doc_id, text, _ in rows]
    assert_same_rows([(doc_id, ids) for (doc_id, _), ids in restored.items()], expected)

    reordered_df = make_documents(spark, reversed(rows)).repartition(3)
    assert_same_rows(
        pack_documents(reordered_df, tokenizer_path, SEPARATOR, sequence_length=256),
        pieces,
    )


def test_sequences_follow_weights_until_a_source_is_exhausted(
    spark, tokenizer_path, token_ids
):
    rows = generate_corpus(["a", "b", None, "unlisted"] * 40)
    weights = {"a": 4, "b": 2, None: 1}
    pieces = collect_dicts(
        pack_documents(
            make_documents(spark, rows), tokenizer_path, 70_000, 256, weights
        )
    )
    for sequence in validate_and_group_sequences(pieces, 256)[:20]:
        source_counts = count_tokens_by_source(sequence)
        assert all(
            abs(source_counts[source] - 256 * weight / 7) < 3
            for source, weight in weights.items()
        )
    assert sum(piece["length"] for piece in pieces) == sum(
        len(token_ids(text)) + 1 for _, text, _ in rows
    )
    assert sum(
        piece["ids"].endswith((70_000).to_bytes(4, "little")) for piece in pieces
    ) == len(rows)


def test_duplicate_documents_are_spread_across_source_queue(spark, tokenizer_path):
    pieces = collect_dicts(
        pack_documents(
            make_documents(spark, generate_corpus("a" * 200) * 3),
            tokenizer_path,
            SEPARATOR,
            256,
        )
    )
    queue_order = sorted({(piece["queue_offset"], piece["doc_id"]) for piece in pieces})
    assert len(queue_order) == 600
    assert (
        sum(prev_id == next_id for (_, prev_id), (_, next_id) in pairwise(queue_order))
        < 10
    )


def test_large_group_of_identical_rows_is_split_across_partitions(
    spark, tokenizer_path
):
    docs_df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "CAST(NULL AS long) AS doc_id", "'the same' AS text", "'a' AS source"
    )
    packed_df = pack_documents(docs_df, tokenizer_path, SEPARATOR, 256)
    pieces = collect_dicts(packed_df.selectExpr("*", "spark_partition_id() AS task"))
    assert len(validate_and_group_sequences(pieces, 256)) == -(-6000 * 3 // 256)
    assert max(Counter(piece["task"] for piece in pieces).values()) < 0.6 * len(pieces)


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), tokenizer_path, SEPARATOR), 0
        ).count()
        == 0
    )


def test_packing_preserves_tokens_and_source_mix_on_sample_corpus(
    spark, data_dirs, token_ids
):
    ids_by_doc = {
        doc["doc_id"]: [*token_ids(doc["text"]), SEPARATOR]
        for doc in read_input_rows(data_dirs["sf0.001"], "documents")
    }
    pieces = collect_dicts(queries.packed_pieces(spark, data_dirs["sf0.001"]))
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(ids),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[piece["start"] :][: piece["length"]], "<u4")
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    totals = count_tokens_by_source(pieces)
    for sequence in validate_and_group_sequences(pieces, 2048)[:-2]:
        source_counts = count_tokens_by_source(sequence)
        assert all(
            abs(source_counts[source] / 2048 - tokens / totals.total()) < 0.005
            for source, tokens in totals.items()
        )
