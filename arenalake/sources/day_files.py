"""Daily event files: JSON arrays of envelopes that game servers write to a landing directory.

Files matching `*.jsonl` or `part-*.json` (Spark exports) contain one envelope per line.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.functions import json_text
from arenalake.functions.nulls import all_present
from arenalake.functions.numbers import zero_if_null
from arenalake.locations import Location
from arenalake.operators.joins import anti_join
from arenalake.operators.unions import union_all
from arenalake.scratch import materialize_with_metrics
from arenalake.session import fallback_settings
from arenalake.sources.named_files import write_named_files

# `land_files` URL-encodes every name and splits long ones into segments within the file name length limit.
_LANDED_PATH_PATTERN = r"^landed-\d+((?:/=[^/]*)+)\.json$"
_PATH_SEGMENT_LENGTH = 180
_FILES_PER_FOLDER = 10_000
_EXTENSIONS = (".json", ".jsonl")
_JSON_LINES_PATTERN = r"\.jsonl$|/part-\d+-[^/]*\.json$"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land_files(files_df: DataFrame, folder: str) -> None:
    """Write each (`file_name`, `body`) row as a file in a new landing directory."""
    bucket = F.pmod(
        F.xxhash64("file_name"), F.lit(files_df.count() // _FILES_PER_FOLDER + 1)
    )
    encoded_name = F.regexp_replace(
        F.url_encode("file_name"), f"(.{{{_PATH_SEGMENT_LENGTH}}})(?=.)", "$1/="
    )
    path = F.format_string("landed-%d/=%s.json", bucket, encoded_name)
    write_named_files(files_df.select(path.alias("path"), "body"), folder)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _parse_envelopes() -> Column:
    """Parse `body` into envelopes, returning null unless it is a complete JSON array of objects."""
    text = F.try_validate_utf8("body")
    return json_text.parse_object_array(text, schemas.ENVELOPE_SCHEMA)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse (`file_name`, `body`) rows into (`file_name`, `envelopes`), with null envelopes for invalid files."""
    return files_df.select(
        "file_name", F.explode(F.array(_parse_envelopes())).alias("envelopes")
    )


def file_envelopes(parsed_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per envelope, with its `file_name` and 1-based `position`."""
    exploded_df = parsed_df.select(
        "file_name", F.posexplode("envelopes").alias("index", "envelope")
    )
    return exploded_df.select(
        "file_name", (F.col("index") + 1).alias("position"), "envelope.*"
    )


def file_counts(parsed_df: DataFrame) -> DataFrame:
    """Return a validity flag and summary counts for each file. All counts are zero for invalid files."""
    envelopes = F.col("envelopes")

    def is_incomplete(envelope: Column) -> Column:
        return ~all_present(*[envelope[name] for name in schemas.REQUIRED_FIELDS])

    metric_arrays = {
        "envelope_count": envelopes,
        "event_id_count": F.array_distinct(F.array_compact(envelopes["event_id"])),
        "match_count": F.array_distinct(F.array_compact(envelopes["match_id"])),
        "incomplete_count": F.filter(envelopes, is_incomplete),
    }
    return parsed_df.select(
        "file_name",
        envelopes.isNotNull().alias("is_valid"),
        *[
            zero_if_null(F.array_size(values)).cast("bigint").alias(name)
            for name, values in metric_arrays.items()
        ],
    )


class LandingFolder:
    """A point-in-time listing of the daily event files in a directory, identified by relative path."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Location(spark, folder)
        patterns = ",".join(f"*{extension}" for extension in _EXTENSIONS)
        # Cap listing parallelism; by default, Spark launches one task per subdirectory.
        listing_settings = {
            _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
        }
        with fallback_settings(spark, listing_settings):
            self._texts = spark.read.text(
                folder,
                wholetext=True,
                recursiveFileLookup=True,
                pathGlobFilter=f"{{{patterns}}}",
            )

    def parsed(self) -> DataFrame:
        """Parse the files with `parse_files`. Each file is parsed by the task that reads it."""
        path = F.col("_metadata.file_path")
        text = F.col("value")
        body = F.when(
            path.rlike(_JSON_LINES_PATTERN), json_text.lines_as_array(text)
        ).otherwise(text)
        return parse_files(self._texts.select(self._name(path), body.alias("body")))

    def parsed_once(self) -> DataFrame:
        """Materialize the parsed files, and include files skipped by the scan as invalid.

        Spark skips zero-byte files and files with any path segment that starts with `_` or `.`.
        """
        spark = self._texts.sparkSession
        parsed_df, scan_metrics = materialize_with_metrics(
            self.parsed(), files=F.count("*")
        )
        dfs = [parsed_df]
        # Reuse Spark's cached file listing without copying it out of the JVM.
        input_files = self._texts._jdf.inputFiles()
        if scan_metrics["files"] < len(input_files):
            path_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                input_files
            )
            string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
            paths_df = DataFrame(
                spark._jsparkSession.createDataset(path_seq, string_encoder).toDF(),
                spark,
            )
            dfs.append(
                anti_join(
                    paths_df.select(self._name(F.col("value"))),
                    parsed_df,
                    ["file_name"],
                )
            )
        if hidden_files := [
            name for name in self._folder.hidden_files() if name.endswith(_EXTENSIONS)
        ]:
            dfs.append(spark.createDataFrame(pa.table({"file_name": hidden_files})))
        return union_all(dfs)

    def _name(self, uri: Column) -> Column:
        path = _percent_decode(F.regexp_replace(uri, "^[^/:]+:(//[^/]*)?", ""))
        rel_path = F.substr(
            path, F.lit(len(self._folder.absolute_path().rstrip("/")) + 2)
        )
        decoded_name = F.url_decode(
            F.replace(F.regexp_extract(rel_path, _LANDED_PATH_PATTERN, 1), F.lit("/="))
        )
        return (
            F.when(rel_path.rlike(_LANDED_PATH_PATTERN), decoded_name)
            .otherwise(rel_path)
            .alias("file_name")
        )
