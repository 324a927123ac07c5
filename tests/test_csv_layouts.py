"""Tests for executor-side detection of CSV headers and line endings across varying file counts and sizes."""

import gzip

import pytest

from hirelake.schemas import EXPORTS
from hirelake.sources import headers
from hirelake.sources.exports import read_csv
from tests.support import assert_same_rows, collect_rows

PLAN_EXPORT = EXPORTS["headcount_plan"]


def _build_plan_csv(
    plan_id: str, line_ending: str = "\n", backwards: bool = False, rows: int = 1
) -> bytes:
    lines = [PLAN_EXPORT, *[[plan_id, "", "", "", "", '"a\r\nplan_id\nb"']] * rows]
    return "".join(
        ",".join(fields[:: -1 if backwards else 1]) + line_ending for fields in lines
    ).encode()


def _get_bytes_read(spark, by_this_thread: bool = False) -> int:
    """Return the bytes Hadoop has read so far. Planning runs on the calling thread, and tasks run on other threads."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        (stats.getThreadStatistics() if by_this_thread else stats).getBytesRead()
        for stats in statistics
    )


def test_loads_many_mixed_layout_files_without_driver_reads(spark, tmp_path):
    for i in range(10_000):
        content = _build_plan_csv(
            str(i), "\r\n" if i % 3 else "\n", backwards=i % 7 == 0
        )
        (tmp_path / f"part {i}.csv").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "64k")
    bytes_before = _get_bytes_read(spark, by_this_thread=True)
    plan_df = read_csv(session, str(tmp_path), "headcount_plan")
    assert _get_bytes_read(spark, by_this_thread=True) == bytes_before
    assert_same_rows(
        collect_rows(plan_df, "plan_id", "notes"),
        [(str(n), "a\r\nplan_id\nb") for n in range(10_000)],
    )


def test_layout_detection_avoids_full_scan_of_large_file(spark, tmp_path):
    content = (
        _build_plan_csv("1", "\r\n").replace(b"plan_id\n", b"")
        + b"2,,,,,some words of a note\r\n" * 3_000_000
    )
    (tmp_path / "large.csv").write_bytes(content)
    bytes_before = _get_bytes_read(spark)
    (layout,) = headers.find_layouts(spark, str(tmp_path), "plan_id")
    assert (layout.header.split(","), layout.line_ending) == (PLAN_EXPORT, "\r\n")
    assert 0 < _get_bytes_read(spark) - bytes_before < len(content) / 10


def test_reads_large_and_small_files_without_changing_session_config(spark, tmp_path):
    (tmp_path / "small.csv").write_bytes(_build_plan_csv("1"))
    (tmp_path / "large.csv").write_bytes(
        b"\xef\xbb\xbf" + _build_plan_csv("2", "\r\n", rows=50)
    )
    (tmp_path / "other.csv.gz").write_bytes(
        gzip.compress(_build_plan_csv("3", backwards=True, rows=70), compresslevel=0)
    )
    session = spark.newSession()
    session.conf.set(headers.SMALL_FILE_BYTES.name, "200")
    original_conf = session.conf.getAll
    plan_df = read_csv(session, str(tmp_path), "headcount_plan")
    assert sorted(collect_rows(plan_df.groupBy("plan_id").count())) == [
        ("1", 1),
        ("2", 50),
        ("3", 70),
    ]
    assert plan_df.sparkSession is session and session.conf.getAll == original_conf


@pytest.mark.parametrize("small_file_bytes", ["1", "1000"], ids=["large", "small"])
@pytest.mark.parametrize(
    "endings",
    [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]],
    ids=["LF", "CRLF", "CR", "all"],
)
def test_handles_all_line_endings_and_leading_blank_lines(
    spark, tmp_path, endings, small_file_bytes
):
    for i, ending in enumerate(endings):
        (tmp_path / f"{i}.csv").write_bytes(
            ending.encode() * 2 + _build_plan_csv(str(i), ending, rows=2)
        )
    session = spark.newSession()
    session.conf.set(headers.SMALL_FILE_BYTES.name, small_file_bytes)
    plan_df = read_csv(session, str(tmp_path), "headcount_plan")
    expected = [(str(i), "a\r\nplan_id\nb") for i in range(len(endings))]
    assert_same_rows(collect_rows(plan_df, "plan_id", "notes"), expected * 2)


@pytest.mark.parametrize(
    "header_ending", ["\n", "\r\n", "\r"], ids=["LF", "CRLF", "CR"]
)
def test_allows_mixed_line_endings_in_one_file_when_multiline_is_disabled(
    spark, tmp_path, header_ending
):
    (tmp_path / "joined.csv").write_bytes(
        f"{','.join(PLAN_EXPORT)}{header_ending}1,,,,,a\r\n2,,,,,b\n3,,,,,c\r".encode()
    )
    plan_df = read_csv(spark, str(tmp_path), "headcount_plan", multiline=False)
    assert collect_rows(plan_df, "plan_id", "notes") == [
        ("1", "a"),
        ("2", "b"),
        ("3", "c"),
    ]


def test_reads_non_hidden_subdirectories_without_partition_discovery(spark, tmp_path):
    for i, subdir in enumerate(
        [".", "2025/june", "notes=late", "_temporary", ".trash"]
    ):
        (tmp_path / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / subdir / "part.csv").write_bytes(
            _build_plan_csv(str(i), backwards=i == 1)
        )
    plan_df = read_csv(spark, str(tmp_path), "headcount_plan")
    assert_same_rows(
        collect_rows(plan_df, "plan_id", "notes"),
        [(str(i), "a\r\nplan_id\nb") for i in range(3)],
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("1,2,3,4,5,6\n", "stray.csv"),
        ("plan_id,team\n1,a\n", "stray.csv has the columns"),
    ],
)
def test_raises_if_any_file_has_invalid_header(spark, tmp_path, content, complaint):
    (tmp_path / "unix.csv").write_bytes(_build_plan_csv("1"))
    (tmp_path / "windows.csv").write_bytes(_build_plan_csv("2", "\r\n"))
    (tmp_path / "stray.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), "headcount_plan").collect()


def test_raises_when_max_layouts_is_exceeded(spark, tmp_path):
    for i in range(headers.MAX_LAYOUTS + 1):
        (tmp_path / f"{i}.csv").write_text(f"plan_id,column{i}\n")
    with pytest.raises(ValueError, match="different header lines"):
        read_csv(spark, str(tmp_path), "headcount_plan")
