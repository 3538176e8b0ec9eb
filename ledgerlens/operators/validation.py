"""Row guards and typed projection for delivered lines, as standalone steps.

The loaders compose these; they are exposed so a job can apply the same
checks to lines from any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.delivery_lines import fields_of, typed_columns


def filter_field_count(lines: DataFrame, n: int, line: str = "line") -> DataFrame:
    """Lines that split at every comma (quotes not special) into exactly ``n`` fields,
    with the split kept as ``fields``."""
    return lines.withColumn("fields", fields_of(line)).where(F.size("fields") == n)


def project_typed_fields(split_lines: DataFrame, kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed table columns from a ``fields`` array: empty fields null, numbers strict."""
    return split_lines.select(*keep, *typed_columns(kind, F.col("fields")))


def filter_numeric_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in which every listed (already typed) field holds a number."""
    return df.dropna(subset=list(columns))
