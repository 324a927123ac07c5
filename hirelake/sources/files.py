"""File utilities built on the Hadoop FileSystem API, so any URI that Spark can read works as a path."""

import re
from contextlib import closing
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def join_path(base: str, *parts: str) -> str:
    """Append components to a path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match a glob pattern. Intended for patterns with few matches."""
    fs, hadoop_path = get_filesystem_and_path(
        spark, join_path(escape_glob(base_dir), pattern)
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target exists. Hadoop would otherwise nest the source inside the target."""
    (fs, source_path), (_, target_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any of the DataFrame's input files is at or under the path."""
    fs, hadoop_path = get_filesystem_and_path(df.sparkSession, path)
    base_uri = urlparse(fs.makeQualified(hadoop_path).toUri().toString())
    input_uris = map(urlparse, df.inputFiles())
    return any(
        uri.netloc == base_uri.netloc and f"{uri.path}/".startswith(f"{base_uri.path}/")
        for uri in input_uris
    )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker for ``is_write_committed``, even if disabled globally."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with a success marker, using delta encodings and Zstandard to halve the default size."""
    return (
        writer_with_success_marker(df)
        .option("compression", "zstd")
        .option("parquet.writer.version", "v2")
    )


def is_write_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to the directory has been committed."""
    return exists(spark, join_path(path, "_SUCCESS"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if the file does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
