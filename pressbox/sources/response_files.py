"""Read and write responses in the fetcher's layout: one file per body, with metadata in the path.

    boxscore/season=2020/season_type=regular/week=3/17_2021-01-05T183000Z.json
    roster/season=2020/school=North%20State/18_2021-01-05T183002Z.json

The file name contains an id, unique within the feed, and the fetch timestamp. A file that does not
follow this pattern gets an id hashed from its path and is treated as older than timestamped files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pressbox.functions.values import format_value
from pressbox.schemas import INPUT_SCHEMAS, LONG, TEXT, TIMESTAMP, schema
from pressbox.session import use_job_settings
from pressbox.sources import file_trees, filesystem, folder_names
from pressbox.sources.scans import create_empty_df

FEED_NAMES = ("boxscore", "schedule", "rating", "roster")

_FILE_NAME_PATTERN = r"/(-?\d+)_([^/]+)\.json(?:\.\w+)?\z"
_FETCH_TIME_FORMAT = "yyyy-MM-dd'T'HHmmss[.SSSSSS]X"


def has_response_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has at least one feed subfolder and no box-score payload table."""
    table_path = f"{folder}/boxscore_payloads"
    if filesystem.exists(spark, f"{table_path}.parquet") or filesystem.exists(
        spark, table_path
    ):
        return False
    return any(filesystem.is_folder(spark, f"{folder}/{feed}") for feed in FEED_NAMES)


def read_responses(
    spark: SparkSession, folder: str, feed: str, *seasons: int
) -> DataFrame:
    """Read one row per file of a feed, with its payload table's columns and the file ``path``.

    Each file is read in full and may be multiline or compressed. Empty files have a null body, and
    request keys missing from the path are null. If ``seasons`` are given, all other season
    partitions are pruned before listing.
    """
    feed_path = f"{folder}/{feed}"
    subpaths = [f"/season={season}" for season in seasons] or [""]
    subpaths = [
        subpath for subpath in subpaths if filesystem.exists(spark, feed_path + subpath)
    ]
    files = (
        file_trees.read_file_tree(
            spark, feed_path, subpaths, len(_get_request_keys(feed))
        )
        if subpaths
        else None
    )
    if files is None:
        files = _read_whole_files(spark, [feed_path + subpath for subpath in subpaths])
    depth = len(filesystem.path_on_disk(spark, feed_path).rstrip("/").split("/")) - 1
    feed_prefix_pattern = rf"\A[^:]+:(?://[^/]*)?(?:/[^/]*){{{depth}}}"
    with_subpath = files.withColumn(
        "place", F.regexp_replace("uri", feed_prefix_pattern, "")
    )
    id_str, timestamp_str = (
        F.regexp_extract("place", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    fetched_at = F.try_to_timestamp(timestamp_str, F.lit(_FETCH_TIME_FORMAT))
    return with_subpath.select(
        F.coalesce(id_str.try_cast(LONG), F.xxhash64("place")).alias("payload_id"),
        *(
            folder_names.extract_partition_value("place", key.name)
            .try_cast(key.dataType)
            .alias(key.name)
            for key in _get_request_keys(feed)
        ),
        F.coalesce(fetched_at, F.timestamp_seconds(F.lit(0))).alias("fetched_at"),
        "body",
        folder_names.percent_decode(F.col("uri")).alias("path"),
    )


def write_responses(payloads: DataFrame, feed: str, folder: str) -> None:
    """Write each payload's body to a UTF-8 file. A null body produces an empty file.

    Spark's writers cannot write a value verbatim, so tasks write through PyArrow, which must be
    able to open the folder. Task retries are idempotent: they write the same bytes to the same
    paths.
    """
    filesystem.make_folder(payloads.sparkSession, f"{folder}/{feed}")
    root = filesystem.to_arrow_uri(payloads.sparkSession, f"{folder}/{feed}")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root)
        for batch in batches:
            for subpath, name, body in zip(*batch.columns):
                temp_path = f"{base_path}/{subpath}/_{uuid.uuid4().hex}"
                fs.create_dir(f"{base_path}/{subpath}")
                with fs.open_output_stream(temp_path) as file:
                    file.write(body.as_py() or b"")
                fs.move(temp_path, f"{base_path}/{subpath}/{name}")
            yield batch.select(["name"])

    timestamp_str = F.replace(format_value(F.col("fetched_at"), TIMESTAMP), F.lit(":"))
    files = payloads.select(
        F.concat_ws(
            "/",
            *(
                folder_names.encode_partition_folder(key.name)
                for key in _get_request_keys(feed)
            ),
        ),
        F.format_string("%d_%s.json", "payload_id", timestamp_str),
        F.col("body").cast("binary"),
    ).toDF("place", "name", "body")
    with use_job_settings(payloads.sparkSession):
        files.mapInArrow(write_batches, "name string").write.format("noop").mode(
            "append"
        ).save()


def _get_request_keys(feed: str) -> list[StructField]:
    non_key_columns = ("payload_id", "fetched_at", "body")
    return [
        column
        for column in INPUT_SCHEMAS[f"{feed}_payloads"]
        if column.name not in non_key_columns
    ]


def _read_whole_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Read each file's ``uri`` and ``body``. Scans skip empty files, so the listing adds them."""
    if not roots:
        return create_empty_df(spark, schema(uri=TEXT, body=TEXT))
    roots = [filesystem.escape_glob(root) for root in roots]
    with use_job_settings(spark):
        text_df = spark.read.text(roots, wholetext=True, recursiveFileLookup=True)
        binary_df = spark.read.load(roots, "binaryFile", recursiveFileLookup=True)

    def normalize_uri(column: str) -> str:
        return f"regexp_replace({column}, '^([^:]+):///', '$1:/') AS uri"

    all_files = spark.createDataFrame(
        pa.table({"file": pa.array(text_df.inputFiles(), pa.string())})
    )
    non_empty_files = binary_df.selectExpr(normalize_uri("_metadata.file_path"))
    empty_files = all_files.selectExpr(normalize_uri("file")).join(
        non_empty_files, "uri", "left_anti"
    )
    bodies = text_df.selectExpr(normalize_uri("_metadata.file_path"), "value AS body")
    return bodies.unionByName(empty_files, allowMissingColumns=True)
