"""Batch and streaming readers for CDC files in landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfold.operators.records import LINE_COLUMN
from ledgerfold.session import tuned

FILE_NAME_COLUMN = "_file_name"

# By default, a file stream skips files modified more than a week before the newest file it has seen.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_TEXT_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def _with_file_name(text_df: DataFrame) -> DataFrame:
    """Add each line's source file name. A large file may arrive as part files in a `_file_name=<name>` directory."""
    parent_dir_sql = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    # Decode twice: the path is URL-encoded, and the writer also escapes partition directory names.
    partition_value_sql = _url_decode_sql(
        _url_decode_sql(f"substr(_folder, {len(FILE_NAME_COLUMN) + 2})")
    )
    file_name_sql = f"if(startswith(_folder, '{FILE_NAME_COLUMN}='), {partition_value_sql}, {_url_decode_sql('_file')})"
    with_path_df = text_df.selectExpr(
        "value", f"{parent_dir_sql} AS _folder", "_metadata.file_name AS _file"
    )
    return with_path_df.selectExpr(
        f"value AS {LINE_COLUMN}", f"{file_name_sql} AS {FILE_NAME_COLUMN}"
    )


def _url_decode_sql(expr: str) -> str:
    return f"if(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files under `path` as rows of `_line` and `_file_name`."""
    with tuned(spark):
        return _with_file_name(
            spark.read.options(**_TEXT_READ_OPTIONS).format("text").load(path)
        )


def stream_lines(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Like `read_lines`, but stream each file once as it arrives. `options` are passed to Spark's file source."""
    return _with_file_name(
        spark.readStream.options(
            **_TEXT_READ_OPTIONS, **ANY_FILE_AGE_OPTIONS, **options
        )
        .format("text")
        .load(path)
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single Parquet file, or the files that arrive under a directory."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # A file stream treats a plain path as a directory, but a glob pattern can also match a single file.
    glob_pattern = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **ANY_FILE_AGE_OPTIONS)
        .parquet(glob_pattern)
    )
