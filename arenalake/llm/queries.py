"""Queries that apply the operators to the tables in a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null
from arenalake.llm import (
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    pii,
    quality_rules,
)
from arenalake.llm.pii_labelers import PII_KINDS
from arenalake.llm.quality_classifier import fit_quality_model, score_quality
from arenalake.llm.token_counts import Vocabulary, count_tokens, load_piece_scores
from arenalake.llm.tokenizer import resolve_tokenizer_path
from arenalake.operators.joins import null_safe_join
from arenalake.sources.inputs import input_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
DOCUMENT_SEPARATOR_ID = 1
# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each labelled `doc_id` with its `label`: 1 for good quality and 0 for bad."""
    labels = spark.read.parquet(input_path(data_dir, "labels"))
    return labels.select("doc_id", F.col("quality").alias("label"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and the n-gram classifier."""
    docs = read_documents(spark, data_dir)
    model = quality_rules.fit_ngram_model(docs, read_quality_labels(spark, data_dir))
    return quality_rules.evaluate_quality(docs, model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        DOCUMENT_SEPARATOR_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of three lines or fifty words removed."""
    return line_dedup.remove_repeated_runs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with 20% of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality_model(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the base spans.

    Rows are deduplicated by id and text, so different texts with the same id each get a row.
    """
    docs = read_documents(spark, data_dir)
    document_key = ["doc_id", "text_hash"]
    kind_order = F.array_position(
        F.lit([kind.name for kind in PII_KINDS]), F.col("kind")
    )
    span = F.struct(
        kind_order.alias("order"),
        "start",
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    counts = {
        f"n_{kind.name}": F.count_if(F.col("kind") == kind.name)
        for kind in PII_KINDS
        if kind.rule
    }
    pii_summary = (
        pii.detect_pii(docs)
        .groupBy(*document_key)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            format_spans(F.when(F.col("is_base"), span)).alias("base"),
            format_spans(span).alias("spans"),
        )
    )
    distinct_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash")
    ).distinct()
    joined = null_safe_join(distinct_docs, pii_summary, document_key).fillna(
        "", ["base", "spans"]
    )
    return joined.select(
        "doc_id",
        *(zero_if_null(name).alias(name) for name in counts),
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(input_path(data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    index = neighbours.build_index(vectors)
    return neighbours.search(
        index, queries, k=20, probes=neighbours.tune_probes(index, queries, k=20).probes
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, unigram token count and token log-probability."""
    vocabulary = Vocabulary.from_scores(
        load_piece_scores(resolve_tokenizer_path(PIECE_MODEL))
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a 0.75 similarity threshold."""
    return near_dedup.near_duplicate_groups(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with its source's target."""
    doc_sizes = mixing.compute_document_sizes(read_documents(spark, data_dir))
    targets = mixing.source_targets(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    sampled_sizes = (
        mixing.mix(doc_sizes, targets)
        .groupBy(*mixing.DOCUMENT_KEY)
        .agg(F.sum("length").alias("taken"))
    )
    joined = null_safe_join(
        null_safe_join(doc_sizes, sampled_sizes, mixing.DOCUMENT_KEY),
        targets,
        ["source"],
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zero_if_null("taken").alias("taken"),
        "source",
    )
