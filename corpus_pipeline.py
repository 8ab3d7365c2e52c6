"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables, and processes
the full output of the previous stage. All but the last return the columns of `docs`.

Usage: `spark-submit corpus_pipeline.py --input-dir corpus --output-dir prepared`.
"""

import argparse
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalake.llm import (
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    queries,
)
from arenalake.llm.bundles import pack_columns, unpack_columns
from arenalake.llm.text import WORD_PATTERN
from arenalake.llm.tokenizer import resolve_tokenizer_path
from arenalake.locations import Location
from arenalake.scratch import materialize_step, release, short_lived_scratch
from arenalake.session import start_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the quality rules. Null and empty texts fail; duplicate rows are preserved."""
    model = quality_rules.fit_ngram_model(
        docs, queries.read_quality_labels(spark, sf_dir)
    )
    quality_results = quality_rules.evaluate_quality(
        docs.select(pack_columns(), "text"), model, carry=["bundle", "text"]
    )
    return unpack_columns(quality_results.filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, dropping any row left without words as a result.

    Null texts, empty texts and duplicate rows pass through unchanged.
    """
    cleaned = line_dedup.remove_repeated_runs(
        docs.select("doc_id", "text", pack_columns())
    )
    return _update_char_counts(
        unpack_columns(
            cleaned.filter(
                (F.col("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
            )
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID.

    Rows with a null ID are dropped. Null and empty texts never match other documents and are kept.
    """
    retained_ids = (
        near_dedup.near_duplicate_groups(docs).filter("kept").select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), F.to_json("bundle"))
    )
    unique_docs = (
        docs.select("doc_id", "text", pack_columns())
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return unpack_columns(unique_docs.join(retained_ids, "doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights of 5, 2 and 1, preserving the total word count.

    A document appears once per epoch that samples from it (up to three), with only the sampled words. Null
    and empty texts are never sampled, null is treated as its own source, and duplicate rows count once.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.source_targets(
        doc_sizes, mixing.cyclic_weights(doc_sizes, queries.SOURCE_WEIGHTS)
    )
    return _update_char_counts(
        mixing.mixed_documents(docs, mixing.mix(doc_sizes, targets))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token IDs.

    Each sequence reflects the input mixture. Duplicate rows are all packed. Null text is treated as empty.
    """
    return packing.pack_documents(
        docs,
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        queries.DOCUMENT_SEPARATOR_ID,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result to the shared scratch directory as Parquet.

    Once a result is written, the stage's intermediate tables and the previous result are released, so
    scratch space never holds more than one stage's input, intermediate data and output.
    """
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(stage_input)
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, int]:
    """Write each stage's result to `output_dir/<stage name>` and return the row counts by stage.

    Results are written to a staging directory and renamed on completion. Completed stages are skipped,
    so an interrupted build resumes where it stopped, and new input requires a new `output_dir`.
    """
    docs = queries.read_documents(spark, sf_dir)
    row_counts = {}
    for name, stage in STAGES:
        result_dir = Location(spark, f"{output_dir}/{name}")
        if not result_dir.exists():
            staging_dir = Location(spark, f"{output_dir}/_{name}-{uuid.uuid4().hex}")
            with short_lived_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_unless_moved(result_dir)
        docs = spark.read.parquet(result_dir.path)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input-dir", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output-dir", required=True, help="gets one Parquet folder for each stage"
    )
    args = parser.parse_args()
    spark = start_session("arenalake corpus pipeline")
    for name, row_count in build(spark, args.input_dir, args.output_dir).items():
        print(f"{name}: {row_count:,} rows")


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text, if that column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
