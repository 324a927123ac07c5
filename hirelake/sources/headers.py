"""Header detection for CSV exports. Files are opened only on executors, never on the driver.

A CSV reader needs the column order and line ending up front, and both can vary between the files of one export. Small
files share tasks and are scanned in full, which is cheaper than one task per file. Each large file gets its own task,
which stops after the header.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from hirelake.operators.skew import SessionSetting, estimate_input_bytes
from hirelake.session import clone_session
from hirelake.sources.scratch import staged

SMALL_FILE_BYTES = SessionSetting("spark.hirelake.csv.smallFileBytes", 1 << 20)

# Each layout needs a separate scan, so directories with more layouts than this are rejected.
MAX_LAYOUTS = 100

_MAX_HEADER_CHARACTERS = 1 << 16

# Matches the first non-blank line, including its line ending.
_FIRST_LINE_PATTERN = r"[^\r\n]+(\r\n|\r|\n)"

_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Spark pushes predicates on this hash down to the file listing, so pruned files are never opened.
_FILE_HASH_EXPR = "xxhash64(_metadata.file_path)"


@dataclass(frozen=True)
class CsvLayout:
    """A header (without line ending), its line ending, an example path and a predicate selecting matching files."""

    header: str
    line_ending: str
    example: str
    files: Column


def _read_first_block_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank, LF-delimited lines in the first block of every file under the path."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.filter(
        (col("_metadata.file_block_start") == 0) & ~col("value").isin("", "\r")
    )


def _select_path_and_line(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "_metadata.file_path AS path", f"left(value, {_MAX_HEADER_CHARACTERS}) AS line"
    )


def _take_first_row_per_partition(df: DataFrame) -> DataFrame:
    """Apply the ``LocalLimit`` of ``limit(1)`` without its ``GlobalLimit``, so each task stops after one row."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def _read_leading_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``path`` and first ``line``. Small files may also return their remaining lines."""
    lines_df = _read_first_block_lines(spark, path)
    if len(lines_df._jdf.inputFiles()) == 1:
        return _select_path_and_line(lines_df).coalesce(1).limit(1)
    threshold_bytes = SMALL_FILE_BYTES.of(lines_df)
    is_small = col("_metadata.file_size") <= threshold_bytes
    small_files_df = _select_path_and_line(lines_df.filter(is_small))
    if estimate_input_bytes(lines_df) <= threshold_bytes:
        return small_files_df
    large_files_df = _read_first_block_lines(
        clone_session(spark, _ONE_TASK_PER_FILE_CONF), path
    ).filter(~is_small)
    return small_files_df.union(
        _take_first_row_per_partition(_select_path_and_line(large_files_df))
    )


def _find_header_candidates(
    spark: SparkSession, path: str, first_column: str
) -> DataFrame:
    """Return the ``path`` and ``line`` (with line ending) of each scanned line that contains ``first_column``."""
    candidates_df = _read_leading_lines(spark, path).filter(
        col("line").contains(first_column)
    )
    return candidates_df.withColumn(
        "line", regexp_extract(concat("line", lit("\n")), _FIRST_LINE_PATTERN, 0)
    )


def _build_layout(line: str, example_path: str, file_filter: Column) -> CsvLayout:
    header = line.rstrip("\r\n")
    return CsvLayout(header, line.removeprefix(header), example_path, file_filter)


def _resolve_mixed_layouts(headers_df: DataFrame, path: str) -> list[CsvLayout]:
    header_counts = headers_df.groupBy("line").agg(
        count("*").alias("files"), F.min("path").alias("example")
    )
    header_counts = sorted(
        header_counts.take(MAX_LAYOUTS + 1), key=lambda row: (row.files, row.line)
    )
    if len(header_counts) > MAX_LAYOUTS:
        raise ValueError(
            f"the files of {path} have over {MAX_LAYOUTS} different header lines"
        )
    minority_groups = headers_df.filter(
        col("line").isin([row.line for row in header_counts[:-1]])
    ).groupBy("line")
    path_hashes = dict(
        minority_groups.agg(
            array_join(collect_list(xxhash64("path").cast("string")), ",")
        ).collect()
    )
    file_filters = {
        line: expr(f"{_FILE_HASH_EXPR} IN ({hashes})")
        for line, hashes in path_hashes.items()
    }
    default_filter = (
        expr(f"{_FILE_HASH_EXPR} NOT IN ({','.join(path_hashes.values())})")
        if path_hashes
        else lit(True)
    )
    return [
        _build_layout(line, example, file_filters.get(line, default_filter))
        for line, _, example in header_counts
    ]


def find_layouts(spark: SparkSession, path: str, first_column: str) -> list[CsvLayout]:
    """Detect the CSV layouts of a file or directory tree, with the most common layout last.

    The last layout matches every file that the others do not, so its reader also sees and rejects files without a
    valid header. The driver collects only one path hash per file of the other layouts, and none if all files share a
    layout.
    """
    candidates_df = _find_header_candidates(spark, path, first_column)
    if not (distinct_headers := candidates_df.select("line").distinct().take(2)):
        raise ValueError(f"{path} has no header line that names {first_column}")
    if len(distinct_headers) == 1:
        return [_build_layout(distinct_headers[0].line, path, lit(True))]

    lines_by_file = candidates_df.withColumn(
        "place", monotonically_increasing_id()
    ).groupBy("path")
    with staged(
        lines_by_file.agg(min_by("line", "place").alias("line")), "headers"
    ) as headers_df:
        return _resolve_mixed_layouts(headers_df, path)
