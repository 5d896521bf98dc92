"""Loading raw tab-separated listing exports, with invalid lines kept in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haveli.operators.analyses import investment_by_city
from haveli.plans.reports import RESULT_TABLES
from haveli.sources.delimited import classify_export_lines, export_lines_to_listings, quarantined_export_lines
from haveli.sources.results import default_store, read_result
from haveli.sources.scratch import materialize
from haveli.sources.tables import SourceTables

PARSED_TABLE = "listings_from_export"
QUARANTINE_TABLE = "listing_lines_quarantine"


def load_listing_export(lines: DataFrame, store) -> None:
    """Parse export lines once and write the typed rows and the quarantined lines to their tables."""
    classified = materialize(classify_export_lines(lines), "export-lines")
    store.write(PARSED_TABLE, export_lines_to_listings(classified))
    store.write(QUARANTINE_TABLE, quarantined_export_lines(classified))


def read_listing_tsv(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Load the ``listing_lines`` export and return the parsed listings table."""
    store = store if store is not None else default_store(spark)
    load_listing_export(SourceTables(spark, source_dir).listing_lines, store)
    return read_result(store, PARSED_TABLE)


def quarantine_listing_lines(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Load the ``listing_lines`` export and return its quarantine table."""
    store = store if store is not None else default_store(spark)
    load_listing_export(SourceTables(spark, source_dir).listing_lines, store)
    return read_result(store, QUARANTINE_TABLE)


def read_stored_investment(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Store the investment report for the dashboard and read it back by table name."""
    store = store if store is not None else default_store(spark)
    t = SourceTables(spark, source_dir)
    name = RESULT_TABLES["investment_by_city"]
    store.write(name, investment_by_city(t.listings, t.localities))
    return read_result(store, name)


_EXPORT_LINES_SQL = """
WITH t AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM listing_lines),
f AS (SELECT *, string_split(text, chr(9)) AS f FROM t),
c AS (
  SELECT *,
    CASE WHEN text = '' THEN 'empty'
         WHEN f[1] = 'Property_ID' THEN 'header'
         WHEN len(f) <> 16 THEN 'field_count'
         WHEN NOT (
           list_bool_and([x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)
                          FOR x IN [f[1], f[6], f[7], f[14], f[15], f[16]]])
           AND list_bool_and([x = '' OR (regexp_full_match(x, '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(x AS DOUBLE) IS NOT NULL)
                          FOR x IN [f[12], f[13]]])) THEN 'bad_number'
         ELSE 'valid' END AS status
  FROM f)"""

READ_LISTING_TSV_SQL = _EXPORT_LINES_SQL + """
SELECT line_id,
  TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS property_id, NULLIF(f[2], '') AS property_name,
  NULLIF(f[3], '') AS property_type, NULLIF(f[4], '') AS property_status, NULLIF(f[5], '') AS project_url,
  TRY_CAST(NULLIF(f[6], '') AS BIGINT) AS price, TRY_CAST(NULLIF(f[7], '') AS BIGINT) AS price_per_unit_area,
  NULLIF(f[8], '') AS size, NULLIF(f[9], '') AS number_of_bhk, NULLIF(f[10], '') AS is_furnished,
  NULLIF(f[11], '') AS posted_on, TRY_CAST(NULLIF(f[12], '') AS DOUBLE) AS latitude,
  TRY_CAST(NULLIF(f[13], '') AS DOUBLE) AS longitude, TRY_CAST(NULLIF(f[14], '') AS BIGINT) AS locality_id,
  TRY_CAST(NULLIF(f[15], '') AS BIGINT) AS suburban_id, TRY_CAST(NULLIF(f[16], '') AS BIGINT) AS builder_id
FROM c WHERE status = 'valid'
"""

QUARANTINE_LISTING_LINES_SQL = _EXPORT_LINES_SQL + """
SELECT line_id, file_name, line_no, line, status AS reason FROM c WHERE status IN ('field_count', 'bad_number')
"""
