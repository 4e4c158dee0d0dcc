"""Read, parse and restore CSV files of prices, FX rates and contracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline_outer,
    lit,
    regexp_extract,
    replace,
    substr,
    trim,
    unhex,
    url_decode,
    when,
)

from riskframes.functions.dates import parse_iso_date
from riskframes.sources.inputs import Columns, to_ddl

_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"
_CORRUPT_RECORD_COLUMN = "_wrong_shape"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Spark generates output file names, so a restored file's original name is hex-encoded in its partition directory.
_RESTORED_NAME = "restored_name"


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `file_path` and `file_name` of every file in a directory, without opening any."""
    files_df = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    return files_df.select("_metadata.file_path", _get_source_file_name())


def read_lines(
    spark: SparkSession, directory: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Recursively read files as `file_name` and `raw_line` rows, optionally filtered to `paths` from `list_files`."""
    lines_df = spark.read.text(directory, recursiveFileLookup=True)
    filtered_df = (
        lines_df
        if paths is None
        else lines_df.filter(col("_metadata.file_path").isin(paths))
    )
    return filtered_df.select(_get_source_file_name(), col("value").alias("raw_line"))


def parse_lines(lines_df: DataFrame, schema: Columns) -> DataFrame:
    """Parse lines into typed columns and add `well_formed`, which is null for blank lines and headers at any position.

    A line is well formed if it has exactly the schema's fields, and each is empty or parses as its type.
    Files are read as text and then parsed, because the CSV source keeps no raw text for lines that only
    these stricter rules reject.
    """
    raw_line = col("raw_line")
    csv_struct = from_csv(
        raw_line,
        to_ddl(dict.fromkeys([*schema, _CORRUPT_RECORD_COLUMN], "string")),
        _CSV_OPTIONS,
    )
    # Inlining parses a line once; a filter on struct fields would parse it again for each field.
    parsed_df = lines_df.select("*", inline_outer(array(csv_struct)))

    typed_columns = {
        name: _cast_field(col(name), dtype)
        for name, dtype in schema.items()
        if dtype != "string"
    }
    well_formed = col(_CORRUPT_RECORD_COLUMN).isNull()
    for name, value in typed_columns.items():
        well_formed &= col(name).isNull() | value.isNotNull()
    is_data = (trim(raw_line) != "") & (replace(raw_line, lit('"')) != ",".join(schema))
    return parsed_df.withColumns(
        {**typed_columns, "well_formed": when(is_data, well_formed)}
    ).drop(_CORRUPT_RECORD_COLUMN)


def restore_csv_files(archive_df: DataFrame, layout: str, output_dir: str) -> str:
    """Append one layout's archived files to `output_dir`, preserving line order, and return the directory."""
    encoded_name = F.hex(concat(lit("/"), "file_name")).alias(_RESTORED_NAME)
    lines_df = archive_df.filter(col("layout") == layout).select(
        encoded_name, "line_no", "raw_line"
    )
    sorted_df = lines_df.hint("rebalance", _RESTORED_NAME).sortWithinPartitions(
        _RESTORED_NAME, "line_no"
    )
    sorted_df.drop("line_no").write.mode("append").partitionBy(_RESTORED_NAME).text(
        output_dir
    )
    return output_dir


def _get_source_file_name() -> Column:
    encoded_name = regexp_extract(
        "_metadata.file_path", f"/{_RESTORED_NAME}=([0-9A-F]+)/[^/]+$", 1
    )
    # Spark reports URI-encoded names, where "+" is literal. Escape it so it is not decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    original_name = substr(unhex(encoded_name).cast("string"), lit(2))
    return (
        when(encoded_name != "", original_name).otherwise(file_name).alias("file_name")
    )


def _cast_field(column: Column, dtype: str) -> Column:
    return (
        parse_iso_date(column)
        if dtype == "date"
        else when(column.rlike(_DECIMAL_PATTERN), column.try_cast(dtype))
    )
