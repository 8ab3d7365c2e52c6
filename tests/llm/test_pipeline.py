"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from arenalake import scratch
from arenalake.scratch import materialize
from arenalake.sources.inputs import input_path
from tests.building import make_arrow_table, make_dataframe
from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpus import (
    junk,
    generate_labelled_texts,
    prose,
    with_clashing_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(doc_id, text, source="a"):
    return doc_id, text, None, source, None if text is None else len(text)


def write_data_folder(data_dir, docs, labels):
    pq.write_table(
        make_arrow_table(docs, DOCUMENTS_SCHEMA), input_path(str(data_dir), "documents")
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int"),
        input_path(str(data_dir), "labels"),
    )
    return str(data_dir)


def test_stages_drop_expected_documents_and_keep_clean_ones(spark, tmp_path, token_ids):
    rng = random.Random(1)
    examples = generate_labelled_texts(1, 200)
    passage = prose(rng, 60)
    unique_line = prose(rng, 40)
    lines = [prose(rng, 40), prose(rng, 40)]
    cases = {
        "original": "\n".join(lines),
        "exact copy": "\n".join(lines),
        "near copy": f"{lines[0]}\n{lines[1]} more",
        "quoted": f"{passage}\n{prose(rng, 30)}",
        "quoting": f"{unique_line}\n{passage}",
        "junk": junk(rng, 80),
        "empty": "",
        "null": None,
    }
    ids = {name: doc_id for doc_id, name in enumerate(cases, 1000)}
    rows = [
        make_document(doc_id, text, "abc"[doc_id % 3])
        for doc_id, (text, _) in enumerate(examples)
    ]
    rows += [make_document(ids[name], text) for name, text in cases.items()]
    data_dir = write_data_folder(
        tmp_path, rows, [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    )

    docs_df = with_clashing_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs[name] = collect_dicts(docs_df)

    output_ids = {
        name: {row["doc_id"] for row in stage_rows}
        for name, stage_rows in outputs.items()
    }
    clean_ids = {doc_id for doc_id, (_, label) in enumerate(examples) if label}
    assert output_ids["quality_rules"] == clean_ids | set(ids.values()) - {
        ids["junk"],
        ids["empty"],
        ids["null"],
    }
    assert output_ids["line_dedup"] == output_ids["quality_rules"] - {ids["exact copy"]}
    assert output_ids["near_dedup"] == output_ids["line_dedup"] - {ids["near copy"]}
    assert [
        row["text"] for row in outputs["near_dedup"] if row["doc_id"] == ids["quoting"]
    ] == [unique_line]

    n_words = sum(len(split_words(row["text"])) for row in outputs["near_dedup"])
    words_by_source = Counter()
    for row in outputs["mixing"]:
        assert row["n_chars"] == len(row["text"])
        words_by_source[row["source"]] += len(split_words(row["text"]))
    assert words_by_source == pytest.approx(
        {"a": n_words * 5 / 8, "b": n_words * 2 / 8, "c": n_words / 8}, abs=0.5
    )
    assert sum(piece["length"] for piece in outputs["packing"]) == sum(
        len(token_ids(row["text"])) + 1 for row in outputs["mixing"]
    )


@pytest.mark.parametrize(
    "name, surviving",
    [
        ("quality_rules", [1, 1, None]),
        ("line_dedup", [1, 1, 2, 3, None]),
        ("near_dedup", [1, 2, 3]),
        ("mixing", [1, None]),
        ("packing", [1, 1, 2, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, surviving):
    rng = random.Random(2)
    rows = [*[(1, prose(rng, 40_000))] * 2, (2, None), (3, ""), (None, prose(rng, 30))]
    docs_df = with_clashing_columns(
        make_dataframe(
            spark, [make_document(*row, source=None) for row in rows], DOCUMENTS_SCHEMA
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_data_folder(tmp_path, [], [])
    )
    result_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert_same_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in surviving])


def test_run_preserves_input_and_cleans_up_intermediate_scratch_data(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    session = spark.newSession()
    original_shared_folder = scratch.shared_folder
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda s: str(scratch_dir) if s is session else original_shared_folder(s),
    )
    data_dir = write_data_folder(
        tmp_path, [make_document(doc_id, prose(rng, 40)) for doc_id in range(9)], []
    )
    pieces_df = corpus_pipeline.run(session, data_dir)
    assert {piece["doc_id"] for piece in collect_dicts(pieces_df)} == set(range(9))
    assert len(list(scratch_dir.glob("*/*"))) == 1
    assert pq.read_table(input_path(data_dir, "documents")).num_rows == 9


def test_failed_build_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        tmp_path, [make_document(doc_id, "a b") for doc_id in range(6)], []
    )
    output_dir, calls = str(tmp_path / "prepared"), []

    def make_filter_stage(condition):
        def stage(spark, docs_df, sf_dir):
            calls.append(condition)
            return docs_df.filter(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id < 4"))
    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_condition))],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id > 0"))],
    )
    assert corpus_pipeline.build(spark, data_dir, output_dir) == {
        "first": 4,
        "second": 3,
    }
    assert calls == ["doc_id < 4", failing_condition, "doc_id > 0"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [], [])).count() == 0
