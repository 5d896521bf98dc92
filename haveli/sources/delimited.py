"""Delimited files: CSV and TSV dimension files, and raw listing export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from haveli.functions.text import DECIMAL_TEXT, INTEGER_TEXT
from haveli.schemas import LISTING_EXPORT

# First field of a header line in a listing export.
EXPORT_HEADER_FIRST_FIELD = "Property_ID"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    quote: str = '"',
) -> DataFrame:
    """Read CSV or TSV with an explicit schema applied by column position.

    The header line, if any, is skipped and its names are ignored, so a
    file whose header differs from the column names still loads. CR LF
    and LF line ends both work and cells are not trimmed. ``quote`` is the
    quoting character; pass ``""`` for files written without quoting, so
    that a stray quote inside a cell is kept as text.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _field_parses(value: Column, kind) -> Column:
    if isinstance(kind, LongType):
        return value.rlike(INTEGER_TEXT) & value.try_cast("long").isNotNull()
    return value.rlike(DECIMAL_TEXT) & value.try_cast("double").isNotNull()


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Tag each raw export line as ``valid``, ``header``, ``empty`` or invalid.

    Input has ``line_id``, ``file_name``, ``line_no`` and ``line``. One
    trailing carriage return is removed before anything else. Added
    columns: ``fields`` (the tab-split text) and ``status``:
    ``"empty"``, ``"header"`` (first field exactly ``Property_ID``),
    ``"valid"`` (16 fields, every numeric field empty or parsing), or the
    quarantine reason ``"field_count"`` / ``"bad_number"``. Row-local
    built-ins only, so it runs in one map stage.
    """
    text = _strip_one_cr(F.col("line"))
    fields = F.split(text, "\t", -1)
    numbers_ok = F.lit(True)
    for i, f in enumerate(LISTING_EXPORT.fields):
        if isinstance(f.dataType, (LongType, DoubleType)):
            value = fields.getItem(i)
            numbers_ok = numbers_ok & ((value == "") | _field_parses(value, f.dataType))
    status = (
        F.when(text == "", "empty")
        .when(fields.getItem(0) == EXPORT_HEADER_FIRST_FIELD, "header")
        .when(F.size(fields) != len(LISTING_EXPORT.fields), "field_count")
        .when(~numbers_ok, "bad_number")
        .otherwise("valid")
    )
    return lines.withColumn("fields", fields).withColumn("status", status)


def export_lines_to_listings(classified: DataFrame) -> DataFrame:
    """Typed listing rows from the ``valid`` lines, fields mapped by position.

    An empty field is NULL; other text is kept exactly, untrimmed.
    """
    cols = [F.col("line_id")]
    for i, f in enumerate(LISTING_EXPORT.fields):
        value = F.nullif(F.col("fields").getItem(i), F.lit(""))
        if f.dataType.typeName() != "string":
            value = value.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return classified.where(F.col("status") == "valid").select(*cols)


def quarantined_export_lines(classified: DataFrame) -> DataFrame:
    """The invalid lines as stored (carriage return kept) with their reason."""
    return classified.where(F.col("status").isin("field_count", "bad_number")).select(
        "line_id", "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def parse_listing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw export lines into (typed listings, quarantined lines)."""
    classified = classify_export_lines(lines)
    return export_lines_to_listings(classified), quarantined_export_lines(classified)
