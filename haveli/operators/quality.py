"""Data-quality reports: broken keys, column profiles, name collisions, bad sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from haveli.functions import cut_at_carriage_return, is_blank, size_parses
from haveli.schemas import LISTINGS


def _key_issue(key, found) -> F.Column:
    return F.when(F.col(key).isNull(), "null").when(F.col(found).isNull(), "missing")


def orphan_listing_keys(
    listings: DataFrame, localities: DataFrame, suburbs: DataFrame, builders: DataFrame
) -> DataFrame:
    """Listing rows whose locality, suburb or builder key is NULL or points nowhere.

    Each check is "null", "missing" or NULL. Three left joins against the
    dimension keys, which are unique; rows with all checks NULL are dropped.
    """
    checks = [
        ("locality_id", localities, "locality_issue"),
        ("suburban_id", suburbs, "suburb_issue"),
        ("builder_id", builders, "builder_issue"),
    ]
    out = listings.select("property_id", "listed_at", "locality_id", "suburban_id", "builder_id")
    for key, dim, _ in checks:
        out = out.join(dim.select(key, F.lit(True).alias(f"_has_{key}")), key, "left")
    issues = [_key_issue(key, f"_has_{key}").alias(name) for key, _, name in checks]
    out = out.select("property_id", "listed_at", *issues)
    return out.where(
        F.col("locality_issue").isNotNull()
        | F.col("suburb_issue").isNotNull()
        | F.col("builder_issue").isNotNull()
    )


ORPHAN_LISTING_KEYS_SQL = """
SELECT l.property_id, l.listed_at,
  CASE WHEN l.locality_id IS NULL THEN 'null' WHEN c.locality_id IS NULL THEN 'missing' END AS locality_issue,
  CASE WHEN l.suburban_id IS NULL THEN 'null' WHEN s.suburban_id IS NULL THEN 'missing' END AS suburb_issue,
  CASE WHEN l.builder_id IS NULL THEN 'null' WHEN b.builder_id IS NULL THEN 'missing' END AS builder_issue
FROM listings l
LEFT JOIN localities c ON l.locality_id = c.locality_id
LEFT JOIN suburbs s ON l.suburban_id = s.suburban_id
LEFT JOIN builders b ON l.builder_id = b.builder_id
WHERE l.locality_id IS NULL OR c.locality_id IS NULL OR l.suburban_id IS NULL OR s.suburban_id IS NULL
   OR l.builder_id IS NULL OR b.builder_id IS NULL
"""


def column_quality_profile(df: DataFrame) -> DataFrame:
    """NULL, blank and exact distinct counts for every column, one row per column.

    Blank means empty or only U+0020 spaces and applies to text columns
    (0 for others). Each column is scanned and counted by value on its
    own, so rows are never multiplied by the number of columns.
    """
    profiles = []
    for f in df.schema.fields:
        values = df.groupBy(F.col(f"`{f.name}`").alias("value")).agg(F.count("*").alias("n"))
        blank = is_blank(F.col("value")) if isinstance(f.dataType, StringType) else F.lit(False)
        rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))
        profiles.append(
            values.agg(
                rows_where(F.col("value").isNull()).alias("null_count"),
                rows_where(blank).alias("blank_count"),
                F.count("value").alias("distinct_count"),
            ).select(F.lit(f.name).alias("column_name"), "null_count", "blank_count", "distinct_count")
        )
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        blank = (
            f"count(CASE WHEN trim({f.name}, ' ') = '' THEN 1 END)"
            if isinstance(f.dataType, StringType)
            else "CAST(0 AS BIGINT)"
        )
        parts.append(
            f"SELECT '{f.name}' AS column_name, count(*) - count({f.name}) AS null_count, "
            f"{blank} AS blank_count, count(DISTINCT {f.name}) AS distinct_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql("listings", LISTINGS)


def locality_name_collisions(localities: DataFrame) -> DataFrame:
    """Locality names held by two or more ids, with their cities and sorted ids."""
    per_name = localities.groupBy("locality_name").agg(
        F.count_distinct("locality_id").alias("id_count"),
        F.count_distinct("city_name").alias("city_count"),
        F.sort_array(F.collect_set("locality_id")).alias("locality_ids"),
    )
    return per_name.where(F.col("id_count") >= 2)


LOCALITY_NAME_COLLISIONS_SQL = """
SELECT locality_name, count(DISTINCT locality_id) AS id_count, count(DISTINCT city_name) AS city_count,
       list_sort(list(DISTINCT locality_id)) AS locality_ids
FROM localities GROUP BY locality_name HAVING count(DISTINCT locality_id) >= 2
"""


def suburb_name_collisions(suburbs: DataFrame) -> DataFrame:
    """Cleaned suburb names held by two or more ids, with the sorted ids."""
    cleaned = suburbs.select(cut_at_carriage_return("suburban_name").alias("suburban_name"), "suburban_id")
    per_name = cleaned.groupBy("suburban_name").agg(
        F.count_distinct("suburban_id").alias("id_count"),
        F.sort_array(F.collect_set("suburban_id")).alias("suburban_ids"),
    )
    return per_name.where(F.col("id_count") >= 2)


SUBURB_NAME_COLLISIONS_SQL = """
SELECT split_part(suburban_name, chr(13), 1) AS suburban_name, count(DISTINCT suburban_id) AS id_count,
       list_sort(list(DISTINCT suburban_id)) AS suburban_ids
FROM suburbs GROUP BY 1 HAVING count(DISTINCT suburban_id) >= 2
"""


def unparsable_size_values(listings: DataFrame) -> DataFrame:
    """Distinct non-NULL size texts that yield no area, with their row counts."""
    sizes = listings.select("size").where(F.col("size").isNotNull())
    return sizes.where(~size_parses("size")).groupBy("size").agg(F.count(F.lit(1)).alias("row_count"))


UNPARSABLE_SIZE_VALUES_SQL = """
SELECT size, count(*) AS row_count FROM listings
WHERE size IS NOT NULL AND NOT coalesce(
  regexp_full_match(replace(split_part(size, ' ', 1), ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
  AND TRY_CAST(regexp_extract(replace(split_part(size, ' ', 1), ',', ''), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL,
  false)
GROUP BY size
"""
