"""I/O for the nine raw exports, as Parquet or CSV with headers. All columns are strings; only null tokens change."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirelake.functions.text import NULL_TOKENS
from hirelake.operators.relational import union_all
from hirelake.schemas import OPTIONAL_COLUMNS, schema_of, string_schema
from hirelake.sources.files import exists, join_path
from hirelake.sources.headers import CsvLayout, find_layouts

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing whitespace are preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingExportError(FileNotFoundError):
    """Raised when a required export is not found in its folder."""


def replace_null_tokens(raw_df: DataFrame) -> DataFrame:
    """Replace values that exactly match a null token with null."""
    tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return raw_df.selectExpr(
        *(
            f"IF(`{name}` IN ({tokens_sql}), NULL, `{name}`) AS `{name}`"
            for name in raw_df.columns
        )
    )


def find_csv(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the file or directory ``<name>.csv`` or ``<name>``, or None if neither exists."""
    paths = (join_path(folder, candidate) for candidate in (f"{name}.csv", name))
    return next((path for path in paths if exists(spark, path)), None)


def _read_csv_with_layout(
    spark: SparkSession, path: str, table: str, layout: CsvLayout, multiline: bool
) -> DataFrame:
    """Read the files under ``path`` that match ``layout``."""
    expected_columns = schema_of(table).names
    header = next(csv.reader([layout.header]))
    missing_optional = [
        name for name in OPTIONAL_COLUMNS.get(table, ()) if name not in header
    ]
    if sorted(header + missing_optional) != sorted(expected_columns):
        raise ValueError(
            f"{layout.example} has the columns {header}, but {table} declares {expected_columns}"
        )
    reader = spark.read.options(
        **_CSV_DIALECT,
        multiLine=multiline,
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    # If the parser auto-detects the line ending, it rewrites line breaks inside quoted fields.
    line_sep = layout.line_ending if multiline else None
    df = reader.csv(
        path, schema=string_schema(header), mode="FAILFAST", lineSep=line_sep
    ).filter(layout.files)
    return df.withColumns(
        {name: lit(None).cast("string") for name in missing_optional}
    ).select(expected_columns)


def read_csv(
    spark: SparkSession, path: str, table: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or directory into the table's declared columns, all as strings.

    Each file's header (its first non-blank line) must contain the declared columns; missing optional columns are
    filled with null. Subdirectories are read recursively, except those starting with ``_`` or ``.``. Files may differ
    in column order and line ending (LF, CRLF or CR). A malformed row fails the read instead of shifting fields.

    Rows are assumed to use the same line ending as their file's header, since any other line break may be part of a
    field. Multiline parsing also makes files unsplittable. If no field contains a line break, pass
    ``multiline=False``: large files are then split across tasks, and line endings may vary between rows.
    """
    layouts = find_layouts(spark, path, first_column=schema_of(table).names[0])
    return union_all(
        _read_csv_with_layout(spark, path, table, layout, multiline)
        for layout in layouts
    )


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    rows_per_file: int = 2_000_000,
    compression: str | None = None,
) -> None:
    """Write a directory of CSV files with headers, encoding nulls as empty fields.

    Rows per file are capped because files with quoted line breaks are not splittable. A ``compression`` codec such
    as ``gzip`` greatly reduces file size, and ``read_csv`` decompresses the files transparently.
    """
    writer = df.write.options(
        **_CSV_DIALECT, emptyValue="", lineSep="\n", maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, mode=mode, compression=compression)


def count_written_csv(spark: SparkSession, path: str, columns: list[str]) -> int:
    """Read back a directory written by ``write_csv`` and return its row count."""
    return (
        spark.read.options(**_CSV_DIALECT, multiLine=True, lineSep="\n")
        .csv(path, string_schema(columns))
        .count()
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the folder with the declared schema, falling back to CSV."""
    schema = schema_of(table)
    parquet_path = join_path(folder, f"{table}.parquet")
    if exists(spark, parquet_path):
        return spark.read.schema(schema).parquet(parquet_path)
    csv_path = find_csv(spark, folder, table)
    if csv_path is None:
        raise MissingExportError(
            f"{folder} holds no Parquet or CSV export named {table}"
        )
    raw_df = read_csv(spark, csv_path, table)
    return raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in schema))


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw export and replace its null tokens, producing the same rows that bronze stores."""
    return replace_null_tokens(read_table(spark, folder, table))
