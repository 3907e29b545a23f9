"""Ingest downloaded ``<symbol>.csv`` files, whose headers vary in case, order and columns."""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    exists,
    get,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)

from barflow.columns import DAILY_FIELDS, DAILY_VALUES
from barflow.functions import parsing
from barflow.functions.series import Series
from barflow.operators.long_series import with_row_number
from barflow.sources.files import Location
from barflow.sources.scratch import new_working_folder

# Doubles represent every integer below this limit exactly, so these volumes lose no precision.
VOLUME_LIMIT = 1e15

# Staged files are distributed across this many subfolders.
_NUM_STAGING_FOLDERS = 16


def _read_whole_files(folder: Location) -> DataFrame:
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder.path).select(
        # Paths are percent-encoded, but "+" is literal and must not be decoded as a space.
        url_decode(replace("path", lit("+"), lit("%2B"))).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def read_folder(folder: Location) -> DataFrame:
    """Recursively read a folder's files into the ``price_files`` schema.

    File IDs are assigned in modification time order. Only metadata is sorted, not file contents.
    """
    files = _read_whole_files(folder)
    by_mtime = Series((), ("modified_at", "file_path"))
    file_ids = with_row_number(files.select(*by_mtime.order), by_mtime)
    return files.join(
        file_ids.select("file_path", col("row_no").alias("file_id")), "file_path"
    )


def stage_files(files: DataFrame) -> DataFrame:
    """Write each row's content, byte for byte, to a staging file and read the files back."""
    folder = new_working_folder(files.sparkSession, "landing")
    for bucket in range(_NUM_STAGING_FOLDERS):
        (folder / str(bucket)).make_folder()
    uri_parts = urlsplit(folder.uri())
    uri = uri_parts._replace(
        scheme={"s3a": "s3"}.get(uri_parts.scheme, uri_parts.scheme)
    ).geturl()

    # Spark's built-in writers would add a trailing newline. Task retries are idempotent.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(*batch.to_pydict().values()):
                path = f"{root}/{file_id % _NUM_STAGING_FOLDERS}/{file_id}"
                with file_system.open_output_stream(path) as file:
                    file.write(content.encode())
            yield batch.select(["file_id"])

    files.select("file_id", "content").dropna().mapInArrow(
        write_files, "file_id bigint"
    ).count()
    file_id = substring_index("file_path", "/", -1).cast("bigint").alias("file_id")
    contents = _read_whole_files(folder).select(file_id, "content")
    return files.drop("content").join(contents, "file_id", "left")


def _trim_field(field: Column) -> Column:
    return btrim(field, lit(' "'))


def add_file_metadata(files: DataFrame) -> DataFrame:
    """Add each file's ``symbol`` and ``status``: ok, ignored, no_content or bad_header.

    The header is parsed into ``width`` (field count) and ``layout`` (each column's field index).
    """
    symbol = regexp_extract("file_path", r"(?:\A|/)([^/]+)\.(?i:csv)\z", 1)
    first_line = regexp_extract("content", r"\A\x{FEFF}?([^\r\n]*)", 1)
    header = transform(
        parsing.split_fields(parsing.ascii_lower(first_line)), _trim_field
    )
    indexes = {
        name: parsing.index_of(
            col("header"), name.removeprefix("trade_").replace("_", " ")
        )
        for name in DAILY_FIELDS
    }
    required_indexes = array(
        *(index for name, index in indexes.items() if name != "adj_close")
    )
    status = (
        when(col("symbol") == "", "ignored")
        .when(coalesce("content", lit("")) == "", "no_content")
        .when(exists(required_indexes, isnull), "bad_header")
        .otherwise("ok")
    )
    return files.withColumns({"symbol": symbol, "header": header}).withColumns(
        {"status": status, "width": size("header"), "layout": array(*indexes.values())}
    )


def lines(files_with_metadata: DataFrame) -> DataFrame:
    """Explode valid files into non-blank data lines; ``fits`` flags a correct field count."""
    exploded = posexplode(split("content", r"\r\n?|\n")).alias("index", "line_text")
    return (
        files_with_metadata.filter(col("status") == "ok")
        .select(
            "file_id", "file_path", "symbol", "modified_at", "width", "layout", exploded
        )
        .filter((col("index") > 0) & (trim("line_text") != ""))
        .withColumn("fields", parsing.split_fields(col("line_text")))
        .withColumns(
            {"line_no": col("index") + 1, "fits": size("fields") == col("width")}
        )
    )


def parse_data_lines(file_lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns and rebuild ``line_text`` in canonical field order."""
    ordered_fields = transform(
        "layout", lambda index: _trim_field(get("fields", index))
    )
    raw_cols = {
        name: col("texts")[position] for position, name in enumerate(DAILY_FIELDS)
    }
    numeric_cols = {name: parsing.parse_number(raw_cols[name]) for name in DAILY_VALUES}
    volume = col("volume")
    valid_volume = when((F.abs(volume) < VOLUME_LIMIT) & (volume % 1 == 0), volume)
    return (
        file_lines.filter("fits")
        .filter(
            ~parsing.is_word(_trim_field(get("fields", col("layout")[0])), ["date"])
        )
        .withColumn("texts", ordered_fields)
        .select(
            "file_id",
            "line_no",
            "symbol",
            parsing.parse_date(raw_cols["trade_date"]).alias("trade_date"),
            *(column.alias(name) for name, column in numeric_cols.items()),
            col("modified_at").alias("loaded_at"),
            array_join("texts", ",", "").alias("line_text"),
        )
        .withColumn("volume", valid_volume.cast("bigint"))
    )
