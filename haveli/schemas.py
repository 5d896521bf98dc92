"""Explicit schemas of the source tables.

Every reader in this package applies one of these instead of inferring
types, so a job fails fast on a changed source instead of silently
re-typing a column.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs):
    return StructType([StructField(name, kind, True) for name, kind in pairs])


# The sixteen columns of a listing export, in file order.
LISTING_EXPORT = _fields(
    ("property_id", LongType()),
    ("property_name", StringType()),
    ("property_type", StringType()),
    ("property_status", StringType()),
    ("project_url", StringType()),
    ("price", LongType()),
    ("price_per_unit_area", LongType()),
    ("size", StringType()),
    ("number_of_bhk", StringType()),
    ("is_furnished", StringType()),
    ("posted_on", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("locality_id", LongType()),
    ("suburban_id", LongType()),
    ("builder_id", LongType()),
)

# A scraped listing row: the export columns plus description and scrape time.
LISTINGS = StructType(
    LISTING_EXPORT.fields
    + [
        StructField("description", StringType(), True),
        StructField("listed_at", TimestampType(), True),
    ]
)

LOCALITIES = _fields(
    ("locality_id", LongType()),
    ("locality_name", StringType()),
    ("city_name", StringType()),
    ("distance_from_airport", DoubleType()),
    ("distance_from_railway", DoubleType()),
)

BUILDERS = _fields(
    ("builder_id", LongType()),
    ("builder_name", StringType()),
    ("builder_rating", DoubleType()),
)

SUBURBS = _fields(
    ("suburban_id", LongType()),
    ("suburban_name", StringType()),
)

LISTING_CHANGES = _fields(
    ("change_id", LongType()),
    ("property_id", LongType()),
    ("op", StringType()),
    ("price", LongType()),
    ("price_per_unit_area", LongType()),
    ("property_status", StringType()),
    ("is_furnished", StringType()),
    ("changed_at", TimestampType()),
    ("received_at", TimestampType()),
)

LISTING_LINES = _fields(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

SOURCE_TABLES = {
    "listings": LISTINGS,
    "localities": LOCALITIES,
    "builders": BUILDERS,
    "suburbs": SUBURBS,
    "listing_changes": LISTING_CHANGES,
    "listing_lines": LISTING_LINES,
}

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
EXPORT_COLUMNS = [f.name for f in LISTING_EXPORT.fields]
