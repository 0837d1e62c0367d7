"""Read and write raw pages stored at paths like ``run-2024-12-24T09_00_00Z/feed-buy/17.html``.

The path segments hold the fetch time in UTC, the URL-encoded feed and the snapshot id.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.sources.folders import qualify_path

_PAGE_PATH = r"/run-([^/]+Z)/feed-([^/]*)/(-?\d+)\.html$"

# Pickle this module by value so executors can run the writer without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one page per file, byte for byte, parsing its id, feed and fetch time from the path."""
    path_error = F.raise_error(
        F.concat(F.lit("not the path of a saved page: "), "path")
    )
    path = F.when(F.col("path").rlike(_PAGE_PATH), F.col("path")).otherwise(path_error)

    def extract_path_group(group_index: int) -> Column:
        return F.regexp_extract(path, _PAGE_PATH, group_index)

    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    return files.select(
        extract_path_group(3).cast("long").alias("snapshot_id"),
        F.url_decode(extract_path_group(2)).alias("feed"),
        F.translate(extract_path_group(1), "_", ":")
        .cast("timestamp")
        .alias("fetched_at"),
        F.col("content").cast("string").alias("html"),
    )


def write_page_folder(pages: DataFrame, folder: str) -> int:
    """Write each non-empty page to its own UTF-8 file and return the number of files written.

    Tasks write the files directly because Spark's text writer would append a newline and
    generate its own file names.
    """
    utc_time = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("fetched_at"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    name = F.format_string(
        "run-%sZ/feed-%s/%s.html",
        F.translate(utc_time.cast("string"), " :", "T_"),
        F.url_encode("feed"),
        "snapshot_id",
    )
    files = (
        pages.filter(F.col("html") != "")
        .select(name.alias("name"), "html")
        .hint("rebalance")
    )
    output_uri = qualify_path(pages.sparkSession, folder)
    counts = files.mapInArrow(partial(_save_files, output_uri), "saved BIGINT")
    return counts.agg(F.zeroifnull(F.sum("saved"))).first()[0]


def _save_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Arrow takes local paths without a scheme, and uses "s3" where Hadoop uses "s3a".
    uri = re.sub(r"^file:(//)?", "", folder).replace("s3a://", "s3://", 1)
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for name, html in zip(batch["name"].to_pylist(), batch["html"], strict=True):
            path = posixpath.join(root, name)
            fs.create_dir(posixpath.dirname(path))
            # Write to a temporary file and rename it, so a failed task leaves no partial page.
            temp_path = f"{path}.{uuid.uuid4().hex}.part"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(html.as_buffer())
            fs.move(temp_path, path)
        yield pa.record_batch({"saved": [batch.num_rows]})
