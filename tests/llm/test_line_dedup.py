"""Tests that winnowing-based line deduplication matches a brute-force reference implementation."""

import random

import pytest

from arenalake.llm import line_dedup, queries
from arenalake.llm.line_dedup import remove_repeated_runs
from tests.comparing import assert_same_rows, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    prose,
    split_words,
)


def reference_line_dedup(texts, min_lines=3, min_words=50, max_run_lines=8):
    """Yield (index, deduplicated text, removed line count) for each text."""
    seen_runs = set()
    for doc_index, text in enumerate(texts):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_lines = [
            (index, line.strip(" \t\x0b\x0c\r"), len(split_words(line)))
            for index, line in enumerate(lines)
            if split_words(line)
        ]
        for start in range(len(nonblank_lines)):
            for end in range(
                start + 1, min(start + max_run_lines, len(nonblank_lines)) + 1
            ):
                indices, run, word_counts = zip(*nonblank_lines[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(word_counts) >= min_words
                ):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen_runs.add(run)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_index, text and deduplicated_text, len(removed_indices)


def run_line_dedup(docs, *limits):
    return remove_repeated_runs(docs, *limits).select("doc_id", "text", "removed_lines")


@pytest.mark.parametrize("limits", [(1, 50), (3, 6), (4, 1000)])
def test_matches_reference_on_random_texts_with_few_distinct_lines(spark, limits):
    rng = random.Random(1)
    lines = ["", " ", *(prose(rng, rng.randint(1, 7)) for _ in range(7))]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    assert_same_rows(
        run_line_dedup(make_numbered_documents(spark, texts), *limits),
        reference_line_dedup(texts, *limits),
    )


def test_removes_long_duplicate_passage_and_keeps_common_short_line(spark):
    rng = random.Random(2)
    passage = prose(rng, 51)
    unique_texts = [prose(rng, 60) for _ in range(300)]
    texts = [f"Read more\n{text}\n  {passage}\r" for text in unique_texts]
    expected = [
        (n, f"Read more\n{unique_texts[n]}" if n else texts[0], int(n > 0))
        for n in range(300)
    ]
    assert_same_rows(run_line_dedup(make_numbered_documents(spark, texts)), expected)


def test_removes_duplicate_second_half_of_long_document(spark):
    half = "\n".join(f"line {index}" for index in range(40_000))
    assert_same_rows(
        run_line_dedup(make_numbered_documents(spark, [f"{half}\n{half}"])),
        [(0, half, 40_000)],
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = "a\nb\nc"
    docs = make_documents(
        spark, [(None, text, "s"), (5, text, None), (5, text, None), (6, text, "s")]
    )
    result = remove_repeated_runs(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    expected = [
        (None, "", "s", "other"),
        (5, text, None, "other"),
        (5, text, None, "other"),
        (6, "", "s", "other"),
    ]
    assert_same_rows(result.select("doc_id", "text", "source", "cuts"), expected)
    assert remove_repeated_runs(make_documents(spark, [])).count() == 0


def test_plan_hashes_lines_once_and_has_no_python_udfs(spark, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(line_dedup, "materialize", capture_plan)
    capture_plan(
        remove_repeated_runs(
            spark.range(3).selectExpr("id as doc_id", "string(id) as text")
        )
    )
    assert plans[0].count("crc32") == 1 and "Exchange" not in plans[0]
    assert not any(keyword in plans[-1] for keyword in ("Python", "Arrow", "Pandas"))


def test_matches_reference_on_sample_corpus(spark, data_dirs):
    docs = sorted(
        read_input_rows(data_dirs["sf0.01"], "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = [
        (docs[n]["doc_id"], *rest)
        for n, *rest in reference_line_dedup([doc["text"] for doc in docs])
    ]
    assert any(removed_count for _, _, removed_count in expected)
    assert_same_rows(queries.deduplicated_lines(spark, data_dirs["sf0.01"]), expected)
