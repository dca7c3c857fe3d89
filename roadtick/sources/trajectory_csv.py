"""Read and write trajectories as CSV. Columns are resolved by header name, never by position."""

from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    concat_ws,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from roadtick.functions.csv_fields import parse_field, split_fields
from roadtick.functions.structs import expand_struct
from roadtick.schemas import OBSERVATION, TRAJECTORY, conform_to_schema
from roadtick.sources import folders
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranking import with_running_aggregate
from roadtick.workspace import materialise

# Escape quotes by doubling them (RFC 4180) and preserve whitespace.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_READ_OPTIONS = {
    # Validate every file's header instead of assuming that it matches the first.
    "enforceSchema": False,
    # By default the parser uses NUL for this character and drops it from quoted text.
    "charToEscapeQuoteEscaping": '"',
}

# Limit file size, as a multiline CSV file is not splittable and is read by a single task.
_ROWS_PER_FILE = 1_000_000

# Marker for an export that contains multiline values.
_MULTI_LINE = "_MULTI_LINE"

# Each export is a numbered folder, visible to readers once its completion marker exists.
_EXPORT_NAME_FORMAT = "export-{:06d}"
_EXPORT_GLOB = "export-" + "[0-9]" * 6
_COMPLETE = "_COMPLETE"


def export_csv(trajectories: DataFrame, folder: str) -> list[str]:
    """Write CSV files with headers under ``folder``, creating it or replacing a previous export.

    The files are written to a numbered subfolder, which supersedes the previous export only once
    complete. Previous exports from this session are then deleted. Those from other sessions are no
    longer read, and their paths are returned for their owner to delete.

    All values round-trip through ``read_csv`` except empty strings, which become null. Raises
    ``FileExistsError`` if the path holds anything other than exports, as the export would hide it.
    """
    spark = trajectories.sparkSession
    previous_exports, entries = (
        list(folders.glob_paths(spark, folder, pattern))
        for pattern in (_EXPORT_GLOB, "*")
    )
    if entries != previous_exports or folders.is_file(spark, folder):
        raise FileExistsError(
            f"{folder} holds something other than a trajectory export"
        )
    version = int(previous_exports[0].rpartition("-")[2]) + 1 if previous_exports else 1
    managed_folders = _managed_export_folders(spark)
    export_path = managed_folders.claim(
        f"{folder}/{_EXPORT_NAME_FORMAT.format(version)}"
    )

    metrics = Observation()
    string_columns = [name for name, dtype in trajectories.dtypes if dtype == "string"]
    has_newlines = bool_or(concat_ws("", *string_columns).rlike(r"[\r\n]")).alias(
        "spans_lines"
    )
    writer = trajectories.observe(metrics, has_newlines).write
    writer.options(**_DIALECT, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        export_path
    )
    if metrics.get.get("spans_lines"):
        folders.create(spark, f"{export_path}/{_MULTI_LINE}")
    folders.create(spark, f"{export_path}/{_COMPLETE}")

    for previous_export in previous_exports:
        managed_folders.remove(previous_export)
    return [
        path
        for path in folders.glob_paths(spark, folder, _EXPORT_GLOB)
        if path in previous_exports
    ]


def find_latest_export(spark: SparkSession, path: str) -> str:
    """Return the latest complete export under ``path``, or ``path`` itself if there is none."""
    marker = next(folders.glob_paths(spark, path, f"{_EXPORT_GLOB}/{_COMPLETE}"), None)
    return marker.rpartition("/")[0] if marker else path


@cache
def _managed_export_folders(spark: SparkSession) -> folders.ManagedFolders:
    return folders.ManagedFolders(spark)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = TRAJECTORY,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that all have the same header, such as an export, in parallel splits.

    Quoted values may span lines only if ``multi_line`` is set or the export is marked as multiline;
    each file is then read by a single task. Columns outside ``schema`` are ignored; missing columns
    and unparseable values are null. A mismatched header fails the job: see ``read_csv_lines`` for
    files with differing headers.
    """
    path = find_latest_export(spark, path)
    multi_line = multi_line or any(folders.glob_paths(spark, path, _MULTI_LINE))
    reader = spark.read.options(**_DIALECT, **_READ_OPTIONS, multiLine=multi_line)
    return conform_to_schema(reader.csv(path), schema)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file``, ``line_no`` (zero-based) and ``line_text``.

    Large files are read in parallel splits. Parse the result with ``parse_csv_lines(lines, "file")``.
    """
    lines = spark.read.text(find_latest_export(spark, path)).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        lit(1).alias("lines"),
        col("value").alias("line_text"),
    )
    lines = materialise(lines, "csv-lines")
    numbered = with_running_aggregate(
        lines, "sum", "lines", ["file"], "read_order", block=col("split")
    )
    return numbered.select(
        "file", zeroifnull("lines_before").alias("line_no"), "line_text"
    )


def parse_csv_lines(lines: DataFrame, file_column: str = "run_id") -> DataFrame:
    """Parse CSV lines into typed columns, using each file's lowest ``line_no`` as its header.

    Each subsequent non-empty line produces an observation. It is flagged as ``damaged`` if its
    field count differs from the header's or a numeric field cannot be parsed.
    """
    header_fields = split_fields(min_by("line_text", "line_no"))
    layouts = lines.groupBy(file_column).agg(
        F.min("line_no").alias("header_no"),
        size(header_fields).alias("width"),
        transform(
            lit(OBSERVATION.names),
            lambda name: array_position(header_fields, name).cast("int") - 1,
        ).alias("places"),
    )
    raw_columns = {
        name: nullif(get("fields", get("places", index)), lit(""))
        for index, name in enumerate(OBSERVATION.names)
    }
    parsed_columns = []
    is_malformed = size("fields") != col("width")
    for field in OBSERVATION:
        parsed = parse_field(col(field.name), field.dataType)
        parsed_columns.append(parsed.alias(field.name))
        is_malformed |= parsed.isNull() & isnotnull(field.name)
    return (
        join_lookup(lines.filter(col("line_text") != ""), layouts, file_column)
        .filter(col("line_no") > col("header_no"))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(raw_columns)
        .select(file_column, "line_no", *parsed_columns, is_malformed.alias("damaged"))
        .select(expand_struct(struct("*")))
    )
