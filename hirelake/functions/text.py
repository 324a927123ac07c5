"""String column helpers for normalization, codes, flags and map literals."""

import json
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    equal_null,
    from_json,
    ifnull,
    lit,
    lower,
    nullif,
    replace,
    rlike,
    translate,
    trim,
    try_element_at,
    when,
)

from hirelake.vocabulary import STAGES

# Null placeholders written by the export tools. Matching is exact, so "NA" is not treated as null.
NULL_TOKENS = ("", "nan", "None")


def folded(text: Column | str) -> Column:
    """Trim and lowercase a string. Codes and names are compared in this normalized form."""
    return lower(trim(text))


def trim_if_matches(text: Column | str, pattern: str) -> Column:
    """Return the trimmed string if it fully matches the regex, otherwise null."""
    trimmed = trim(text)
    return when(rlike(trimmed, lit(rf"^{pattern}\z")), trimmed)


def without_accents(text: Column | str) -> Column:
    """Strip accents from Latin letters, so that ``é`` becomes ``e``."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x250))
    }
    ascii_mapping = {
        letter: base for letter, base in base_letters.items() if base.isascii()
    }
    return translate(text, "".join(ascii_mapping), "".join(ascii_mapping.values()))


def matches_code(text: Column | str, code: str) -> Column:
    """Check whether the trimmed, lowercased string equals ``code``. Returns false for null."""
    return equal_null(folded(text), lit(code))


def yes_no(text: Column | str) -> Column:
    """Parse a boolean where only the word ``true`` is true. Null, ``1`` and ``yes`` are false."""
    return matches_code(text, "true")


def normalize_or_null(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if it is blank."""
    return lower(nullif(trim(text), lit("")))


def concat_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, treating nulls as empty strings."""
    empty = lit("")
    return concat(ifnull(first_name, empty), lit(" "), ifnull(last_name, empty))


def composite_key(*parts: Column | str) -> Column:
    """Concatenate the parts into a collision-free string key, which is null if any part is null."""
    escaped = (replace(part, lit("|"), lit("|.")) for part in parts)
    return concat(*(token for part in escaped for token in (part, lit("||"))))


def dq_flag(condition: Column, code: str) -> Column:
    """Build a non-null data quality flag: ``code`` if the condition is true, otherwise an empty string."""
    return when(condition, code).otherwise("")


def constant_map(
    entries: Mapping[str, str | int], value_type: str = "string"
) -> Column:
    """Build a map literal. Using JSON takes one JVM call instead of two per entry, and Catalyst constant-folds it."""
    return from_json(lit(json.dumps(dict(entries))), f"map<string,{value_type}>")


def position_in(label: Column | str, order: Sequence[str]) -> Column:
    """Return the zero-based index of the label in ``order``, or null if it is not listed."""
    return try_element_at(
        constant_map({name: index for index, name in enumerate(order)}, "int"), label
    )


def stage_order(stage: Column | str) -> Column:
    """Return the index of a normalized stage name in the hiring process, or null for any other stage."""
    return position_in(stage, STAGES)
