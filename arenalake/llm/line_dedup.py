"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is `min_lines` consecutive lines, or fewer lines with at least `min_words` words. Its fingerprint
is the line with the minimum hash. That choice depends only on the window, so two copies of a run always
share fingerprints at the same positions. Fingerprints that occur once are dropped. The rest are extended
backwards and forwards to cover each window that selected them, then joined to the earliest position
with the same extension. Overlapping matches together cover the whole repeated run.

Each occurrence joins only to that earliest position, so a line that appears in a third of all documents
costs no more than the same number of distinct lines. Only built-in Spark functions are used.
"""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.llm.text import WORD_PATTERN
from arenalake.operators.joins import null_safe_join
from arenalake.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_repeated_lines(
    docs_df: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the zero-based `line` number for each line in a previously seen run.

    A run needs at least `min_lines` lines or `min_words` words. It was previously seen if it occurs in a
    document with a smaller id or earlier in the same document. Null ids sort last, and different texts with
    the same id are ordered by hash. Lines are compared after trimming whitespace. Lines with no words are
    skipped during matching, and belong to a run only if they fall inside it.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    fingerprints_df = materialize(_fingerprints(docs_df, min_lines, min_words))
    duplicates_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    position = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *_DOCUMENT_KEY, "first_line"
    )
    extensions_df = null_safe_join(
        fingerprints_df, duplicates_df, ["fingerprint"], "left_semi"
    ).select(*_DOCUMENT_KEY, "fingerprint", F.inline("extensions"))
    join_keys = ["fingerprint", "extension"]
    earliest_df = (
        extensions_df.groupBy(*join_keys)
        .agg(F.min(position).alias("earliest"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return (
        null_safe_join(
            extensions_df, earliest_df, join_keys, "inner", position > F.col("earliest")
        )
        .select(
            *_DOCUMENT_KEY,
            F.explode(F.sequence("first_line", "last_line")).alias("line")
        )
        .distinct()
    )


def remove_repeated_runs(
    docs_df: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` from `text`, and add their count as `removed_lines`.

    The first occurrence of a line is always kept. Null and empty texts are unchanged, and a fully duplicated
    text becomes empty; no rows are dropped. Rows with the same id and text count as one document and get the
    same result. Other columns are preserved, but an existing `removed_lines` column is overwritten.
    """
    repeated_lines_df = (
        find_repeated_lines(docs_df, min_lines, min_words)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("line")).alias("cuts"))
    )
    keyed_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(
        _remove_lines("row.text", "cuts")
    )
    removed_count = F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long")
    cleaned_row = (
        F.col("row").withField("text", text).withField("removed_lines", removed_count)
    )
    return (
        null_safe_join(keyed_df, repeated_lines_df, _DOCUMENT_KEY)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _fingerprints(docs_df: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per line that has a window's minimum hash, listing those windows in `extensions`."""
    lines = F.col("lines")
    # A window needs at least two lines to cover the blank lines between them.
    max_window_size = max(min_lines, 2)
    window_frames = [
        (before, after)
        for before in range(max_window_size)
        for after in range(max_window_size - before)
    ]

    def build_extension(index: Column, before: int, after: int) -> Column:
        """Return the window around a line, or null unless it is valid and the line is its rightmost minimum."""
        window = [F.get(lines, index + offset) for offset in range(-before, after + 1)]
        candidate_hash = window[before]["hash"]
        conditions = [
            *(candidate_hash <= line["hash"] for line in window[:before]),
            *(candidate_hash < line["hash"] for line in window[before + 1 :]),
            F.lit(len(window) >= min_lines)
            | (reduce(add, (line["words"] for line in window)) >= min_words),
        ]
        window_hash = F.xxhash64(
            *(line[field] for line in window for field in ("hash", "checksum"))
        )
        first = window[0]["number"]
        last = window[-1]["number"]
        extension = F.struct(
            window_hash.alias("extension"),
            first.alias("first_line"),
            last.alias("last_line"),
        )
        return F.when(reduce(and_, conditions), extension)

    def build_candidate(line: Column, index: Column) -> Column:
        extensions = F.array_compact(
            F.array(*(build_extension(index, *frame) for frame in window_frames))
        )
        return F.struct(
            line["hash"].alias("fingerprint"), extensions.alias("extensions")
        )

    fingerprints = F.filter(
        F.transform(lines, build_candidate), lambda line: F.size(line["extensions"]) > 0
    )
    hashed_df = docs_df.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _hash_lines("text").alias("lines"),
    )
    return hashed_df.select(*_DOCUMENT_KEY, F.inline(fingerprints))


def _hash_lines(text: str) -> Column:
    """Return the line number, word count and two independent hashes of each line that contains a word."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).cast("long").alias("words"),
            F.xxhash64(line).alias("hash"),
            F.crc32(line.cast("binary")).alias("checksum"),
        )

    trimmed_lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    return F.filter(
        F.transform(trimmed_lines, build_line_struct), lambda line: line["words"] > 0
    )


def _remove_lines(text: str, line_numbers: str) -> Column:
    """Remove the lines at `line_numbers`, which must be ascending, in time linear in the text length."""
    previous_numbers = F.slice(
        F.array_prepend(line_numbers, -1), 1, F.size(line_numbers)
    )
    mask_segments = F.zip_with(
        previous_numbers,
        line_numbers,
        lambda previous, current: F.array_append(
            F.array_repeat(F.lit(False), current - previous - 1), True
        ),
    )
    retained_lines = F.zip_with(
        F.split(text, "\n"),
        F.flatten(mask_segments),
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.array_join(retained_lines, "\n")
