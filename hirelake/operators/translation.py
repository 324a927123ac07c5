"""Map free text to canonical values using a lookup table."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ifnull, lit, trim

from hirelake.functions.text import constant_map, folded
from hirelake.operators.skew import lookup_join


class ValueMapping:
    """A two-column lookup table from normalized text to value, with one row per key.

    A table of up to ``max_inline`` rows is inlined as a map literal, which avoids a join and costs nothing when the
    output column is pruned. Larger tables are joined.
    """

    def __init__(self, mapping_df: DataFrame, max_inline: int = 256) -> None:
        self._pairs = mapping_df
        self._max_inline = max_inline

    @cached_property
    def _constant(self) -> Column | None:
        entries = self._pairs.take(self._max_inline + 1)
        if len(entries) > self._max_inline:
            return None
        return constant_map(dict(entries), value_type=self._pairs.dtypes[1][1])

    def attach(
        self, df: DataFrame, text_col: str, into: str, fallback: Column | None = None
    ) -> DataFrame:
        """Look up the normalized ``text_col`` and write the value to ``into``, defaulting to ``fallback`` or null."""

        def apply_fallback(value: Column) -> Column:
            return value if fallback is None else ifnull(value, fallback)

        if self._constant is not None:
            return df.withColumn(into, apply_fallback(self._constant[folded(text_col)]))
        mapping_df = self._pairs.toDF("_spelling", "_value")
        joined_df = lookup_join(
            df.withColumn("_spelling", folded(text_col)), mapping_df, "_spelling"
        )
        return (
            joined_df.select(*df.columns, "_value")
            .withColumn(into, apply_fallback(col("_value")))
            .drop("_value")
        )

    def translate(
        self,
        df: DataFrame,
        text_col: str,
        into: str | None = None,
        default: str | None = None,
    ) -> DataFrame:
        """Map ``text_col`` in place or ``into`` another column. Unmapped text is trimmed, or set to ``default``."""
        return self.attach(
            df,
            text_col,
            into or text_col,
            trim(text_col) if default is None else lit(default),
        )
