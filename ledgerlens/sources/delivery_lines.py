"""Typed parsing of delivered CSV lines.

Deliveries are comma-separated text written by the exporter.  The split
is naive: quotes have no meaning, so a quoted list of several function
selectors adds fields and the line fails the field-count check, exactly
as the original exporter's consumers treat it.  Each kind has a fixed
field count (transactions 15, blocks 19, contracts 6); fields map by
position onto the table columns, an empty field is null, text is kept
verbatim and numbers are parsed strictly.

The same parse serves a table of delivered lines (``export_lines``), raw
CSV files read straight from storage, and the streaming loader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numbers import bad_number, strict_integer
from ledgerlens.sources.schemas import DELIVERY_KINDS

KINDS = tuple(DELIVERY_KINDS)


def kind_of(file_name: str | Column = "file_name") -> Column:
    """Delivery kind: the text of the file name before the first '/'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def fields_of(line: str | Column = "line") -> Column:
    """The line split at every comma; trailing empty fields are kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def expected_fields(kind: str) -> int:
    return DELIVERY_KINDS[kind][1]


def _type_name(dtype: T.DataType) -> str:
    return "decimal(38,0)" if isinstance(dtype, T.DecimalType) else "bigint"


def typed_field(fields: Column, position: int, name: str, dtype: T.DataType) -> Column:
    """Convert the field at 0-based ``position`` to the column ``name`` of type ``dtype``."""
    raw = F.get(fields, position)
    text = F.when(raw != "", raw)
    if isinstance(dtype, T.StringType):
        out = text
    elif isinstance(dtype, T.BooleanType):
        out = F.when(raw == "True", F.lit(True)).when(raw == "False", F.lit(False))
    elif isinstance(dtype, T.ArrayType):
        out = F.when(raw == "", F.array().cast("array<string>")).otherwise(F.array(raw))
    elif isinstance(dtype, (T.LongType, T.DecimalType)):
        out = strict_integer(text, _type_name(dtype))
    else:
        raise TypeError(f"unsupported column type {dtype}")
    return out.cast(dtype).alias(name)


def numeric_positions(kind: str) -> list[tuple[int, str]]:
    """0-based positions and Spark type names of a kind's numeric fields."""
    fields, _ = DELIVERY_KINDS[kind]
    return [(i, _type_name(t)) for i, (_, t) in enumerate(fields)
            if isinstance(t, (T.LongType, T.DecimalType))]


def typed_columns(kind: str, fields: Column) -> list[Column]:
    cols, _ = DELIVERY_KINDS[kind]
    return [typed_field(fields, i, name, dtype) for i, (name, dtype) in enumerate(cols)]


def data_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Data lines (line 1 of each file is its header), optionally of one kind."""
    out = lines.where(F.col("line_no") > 1)
    if kind is not None:
        out = out.where(F.col("file_name").startswith(f"{kind}/"))
    return out


def parse_lines(lines: DataFrame, kind: str, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed rows of one kind from a frame of delivered lines.

    ``lines`` has at least ``file_name``, ``line_no`` and ``line``.  Lines
    whose field count is wrong yield nothing; the ``keep`` columns are
    carried in front of the typed columns.
    """
    n = expected_fields(kind)
    fields = fields_of("line")
    return (data_lines(lines, kind)
            .where(F.size(fields) == n)
            .select(*[F.col(c) for c in keep], *typed_columns(kind, fields)))


def bad_number_reason(kind: str, fields: Column) -> Column:
    """True when some numeric field of a correctly-sized line is malformed."""
    checks = [bad_number(F.get(fields, i), t) for i, t in numeric_positions(kind)]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def quarantine_reason(kind_col: Column, fields: Column) -> Column:
    """'field_count', 'bad_number' or null for a delivered data line."""
    n = F.size(fields)
    expr = None
    for kind in KINDS:
        wrong = n != expected_fields(kind)
        reason = (F.when(wrong, F.lit("field_count"))
                  .when(bad_number_reason(kind, fields), F.lit("bad_number")))
        expr = (F.when(kind_col == kind, reason) if expr is None
                else expr.when(kind_col == kind, reason))
    return expr


def quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed data line of the three kinds, with its reason.

    Nothing is dropped silently: a line is either loaded whole, loaded
    with a malformed number set to null (and listed here), or listed here
    because its field count is wrong.
    """
    fields = fields_of("line")
    kind = kind_of("file_name")
    known = F.col("file_name").startswith("transactions/")
    for k in KINDS[1:]:
        known = known | F.col("file_name").startswith(f"{k}/")
    return (lines.where((F.col("line_no") > 1) & known)
            .select("file_name", "line_no", kind.alias("kind"),
                    quarantine_reason(kind, fields).alias("reason"),
                    F.size(fields).alias("n_fields"))
            .where(F.col("reason").isNotNull()))


def scan_csv(spark: SparkSession, path: str, kind: str, header: bool = True) -> DataFrame:
    """Typed rows of one kind from raw CSV files at ``path`` (any Hadoop URI).

    Each line is read whole as text; with ``header`` the first line of
    every file is skipped.  The CSV reader is used only to drop headers:
    its separator and quote are set to characters that never occur, so it
    never splits or unquotes, and the split happens in ``parse_lines``.
    """
    if header:
        raw = (spark.read.schema("line string")
               .options(header=True, sep="\u0001", quote="\u0000", escape="\u0000",
                        comment="\u0000", ignoreLeadingWhiteSpace=False,
                        ignoreTrailingWhiteSpace=False, nullValue="\u0000")
               .csv(path))
    else:
        raw = spark.read.text(path).withColumnRenamed("value", "line")
    lines = raw.select(F.lit(f"{kind}/").alias("file_name"), F.lit(2).cast("bigint").alias("line_no"),
                       F.coalesce(F.col("line"), F.lit("")).alias("line"))
    return parse_lines(lines, kind, keep=())


def scan_transactions(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Typed transactions from raw 15-field CSV files."""
    return scan_csv(spark, path, "transactions", header)


def scan_blocks(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Typed blocks from raw 19-field CSV files."""
    return scan_csv(spark, path, "blocks", header)


def scan_contracts(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Typed contracts from raw 6-field CSV files."""
    return scan_csv(spark, path, "contracts", header)
