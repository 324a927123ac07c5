"""Column expressions that the corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def text_or_empty(column: str) -> Column:
    """The text, with null read as empty and bytes that are not UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def fingerprint(*columns: Column | str) -> Column:
    """128 bits that stand for the values, as text. With 64, different values would collide in a large corpus."""
    return concat_ws("-", F.hex(xxhash64(*columns)), F.hex(xxhash64(lit(1), *columns)))


def document_key(id_column: str, text_column: str) -> Column:
    """A key that sorts like its field ``id``, nulls last, and tells different texts with one id apart.

    It is never null, so rows without an id can be joined on it too.
    """
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("version"),
    )


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once for ``use``. An expression inside an array function is otherwise redone per element."""
    return transform(array(value), use)[0]
