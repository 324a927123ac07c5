"""Metadata stored with each table: the as-of date of its exports, its bucket count and its most frequent keys."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from hirelake.operators.skew import KeyCounts
from hirelake.sources.commits import MANIFEST
from hirelake.sources.files import join_path, read_text_file, write_text_file


@dataclass(frozen=True)
class Manifest:
    """Table metadata, stored in the table directory and committed with the data so that their versions always match."""

    as_of: date | None = None
    buckets: int | None = None
    key_counts: Mapping[str, KeyCounts] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, table_path: str) -> "Manifest":
        """Read a table's manifest, returning an empty manifest if there is none."""
        if not (text := read_text_file(spark, join_path(table_path, MANIFEST))):
            return cls()
        fields = json.loads(text)
        counts = {
            column: KeyCounts.from_json(serialized)
            for column, serialized in fields["key_counts"].items()
        }
        return cls(
            fields["as_of"] and date.fromisoformat(fields["as_of"]),
            fields["buckets"],
            counts,
        )

    def write(self, spark: SparkSession, table_path: str) -> None:
        """Write the manifest, which marks the table directory as complete."""
        counts = {
            column: column_counts.to_json()
            for column, column_counts in self.key_counts.items()
        }
        fields = {
            "as_of": self.as_of and self.as_of.isoformat(),
            "buckets": self.buckets,
            "key_counts": counts,
        }
        write_text_file(spark, join_path(table_path, MANIFEST), json.dumps(fields))
