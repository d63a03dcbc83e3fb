"""Read download folders as tables with one row per file.

A file named `<id>_<station>_<name>` encodes its arrival sequence number and source station. Files
with other names are also read, with both values null. Subfolders are read recursively.
"""

import logging
import math
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import filesystem
from skyledger.schema import STATION_ID
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

# By default a stream would ignore a file that is moved in with a modification time over a week old.
WATCH_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
# Target number of input bytes for each task to decompress and parse.
TASK_BYTES = 16 << 20

# Without the filter Spark would read a name like `_a=b`, which it treats as a partition.
_LIST_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "[!_]*"}
_FILE_PREFIX_PATTERN = r"^(-?\d+)_(-?\d+)_"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Auxiliary files left by writers: success markers, checksums and partially written files.
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.(crc|partial))$|/_temporary/")
# Names with unsafe characters are percent-encoded and prefixed with `_ENCODED`. Long names are
# split into nested subfolders every `_NAME_LENGTH` characters.
_ENCODED = "%%"
_CONTINUED = "+/+"
_NAME_LENGTH = 200


def extract_station_id(path: Column) -> Column:
    """Return the station ID from the file name prefix, or null if there is none."""
    return F.regexp_extract(
        F.substring_index(path, "/", -1), _FILE_PREFIX_PATTERN, 2
    ).try_cast("bigint")


def _select_file_columns(files_df: DataFrame, id_column: str) -> DataFrame:
    prefixed_name = F.substring_index(
        F.replace("path", F.lit(_CONTINUED), F.lit("")), "/", -1
    )
    name = F.regexp_replace(prefixed_name, _FILE_PREFIX_PATTERN, "")
    decoded = F.when(
        name.startswith(_ENCODED), F.try_url_decode(F.substr(name, F.lit(3)))
    )
    return files_df.select(
        F.regexp_extract(prefixed_name, _FILE_PREFIX_PATTERN, 1)
        .try_cast("bigint")
        .alias(id_column),
        extract_station_id(prefixed_name).alias(STATION_ID),
        F.coalesce(decoded, name).alias("file_name"),
        F.col("length").alias("file_size"),
        F.col("content").alias("file_bytes"),
    )


def _encode_file_name(name: str) -> str:
    encoded = quote(name, safe="")
    offsets = range(0, len(encoded), _NAME_LENGTH)
    return _ENCODED * (encoded != name) + _CONTINUED.join(
        encoded[offset : offset + _NAME_LENGTH] for offset in offsets
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return filesystem.qualify_path(spark, folder).replace("s3a://", "s3://", 1)


def read_skipped_files(spark: SparkSession, folder: str, id_column: str) -> DataFrame:
    """Read the files that Spark's reader skips: empty files and names starting with `_` or `.`.

    A single task lists the folder with pyarrow. If pyarrow does not support the file system, a
    warning is logged and the result is empty.
    """
    uri = _to_arrow_uri(spark, folder)
    num_listings = 1
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        log.warning("Empty and hidden files in %s cannot be listed: %s", folder, error)
        num_listings = 0

    def scan_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            arrow_fs, root = fs.FileSystem.from_uri(uri)
            for file in arrow_fs.get_file_info(fs.FileSelector(root, recursive=True)):
                relative_path = file.path.removeprefix(root.rstrip("/"))
                is_skipped = file.is_file and (
                    not file.size or re.search("/[_.]", relative_path)
                )
                if is_skipped and not _METADATA_FILE_PATTERN.search(relative_path):
                    with arrow_fs.open_input_stream(
                        file.path, compression=None
                    ) as stream:
                        record = {
                            "path": file.path,
                            "length": file.size,
                            "content": stream.read(),
                        }
                    yield pa.RecordBatch.from_pylist([record])

    schema = "path string, length bigint, content binary"
    return _select_file_columns(
        spark.range(num_listings, numPartitions=1).mapInArrow(scan_folder, schema),
        id_column,
    )


def read_folder(spark: SparkSession, folder: str, id_column: str) -> DataFrame:
    """Return each file's `id_column`, `station_id`, `file_name`, `file_size` and `file_bytes`."""
    files_df = spark.read.format("binaryFile").options(**_LIST_OPTIONS).load(folder)
    # Coalesce by size: Spark packs only a few dozen files into a partition, however small they are.
    total_bytes = int(files_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )
    skipped_df = materialise(read_skipped_files(spark, folder, id_column))
    return _select_file_columns(files_df.coalesce(num_partitions), id_column).union(
        skipped_df
    )


def read_folder_stream(
    spark: SparkSession, folder: str, id_column: str, batch_bytes: int
) -> DataFrame:
    """Stream incoming files in micro-batches of about `batch_bytes`.

    Files covered by `read_skipped_files` are not included.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader.options(maxBytesPerTrigger=batch_bytes, **WATCH_OPTIONS | _LIST_OPTIONS)
    return _select_file_columns(reader.load(folder), id_column)


def write_folder(
    files_df: DataFrame, folder: str, id_column: str, content: Column
) -> None:
    """Write each row of `files_df` as a file in `folder`, from the executors.

    Each file is written to a temporary path and renamed once complete, so a retried task or a
    stream watching the folder never sees a partial file.
    """
    filesystem.make_directory(files_df.sparkSession, folder)
    uri = _to_arrow_uri(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for prefix, name, data in zip(*batch.columns):
                temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(data.as_buffer())
                path = f"{root}/{prefix}_{_encode_file_name(str(name))}"
                if _CONTINUED in path:
                    arrow_fs.create_dir(path.rpartition("/")[0])
                arrow_fs.move(temp_path, path)
            yield batch.select(["label"])

    output_df = files_df.select(
        F.concat_ws("_", id_column, STATION_ID).alias("label"),
        "file_name",
        content.cast("binary"),
    )
    output_df.mapInArrow(write_partition, "label string").write.format("noop").mode(
        "append"
    ).save()
