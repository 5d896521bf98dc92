"""Rule-based labels used by the market reports.

Each rule is a first-match ``when`` chain; a comparison with NULL never
matches, so NULL inputs fall through to the default.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Demand band letters and their lower bounds (exclusive) on unit price,
# from the highest band down; anything else is "r".
DEMAND_BANDS = [("v", 15000), ("i", 10000), ("b", 8000), ("g", 6000), ("y", 4000), ("o", 2000)]
LOWEST_DEMAND_BAND = "r"

# Colour names of the demand bands on the dashboard map.
DEMAND_COLORS = {
    "v": "violet",
    "i": "indigo",
    "b": "blue",
    "g": "green",
    "y": "yellow",
    "o": "orange",
    "r": "red",
}

# Posting-age buckets in chart order.
AGE_BUCKETS = ["Before_last_year", "Last_year", "This_year"]

# Furnishing states shown on the dashboard, exactly as stored.
FURNISHING_STATES = ["Furnished", "Semi-Furnished", "Unfurnished"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def demand_band(unit_price) -> Column:
    """One of seven letters from a unit price; NULL gives the lowest band."""
    p = _col(unit_price)
    expr = None
    for letter, bound in DEMAND_BANDS:
        expr = F.when(p > bound, letter) if expr is None else expr.when(p > bound, letter)
    return expr.otherwise(LOWEST_DEMAND_BAND)


def demand_color(band) -> Column:
    """Colour name of a demand band letter, NULL for anything else."""
    pairs = []
    for letter, colour in DEMAND_COLORS.items():
        pairs += [F.lit(letter), F.lit(colour)]
    return F.try_element_at(F.create_map(*pairs), _col(band))


def age_bucket(posted_on) -> Column:
    """Posting-age bucket from relative text such as ``"3 days ago"``.

    ``This_year`` if the text contains "month" or "day"; else ``Last_year``
    if it contains "year" and "1" or "a"; else ``Before_last_year``, NULL
    included. Matching is case-sensitive. Because "year" itself contains
    an "a", every text with "year" but no month or day is ``Last_year``
    ("7 years ago" too), while "5 hours ago" and "2 weeks ago" are
    ``Before_last_year``.
    """
    p = _col(posted_on)
    return (
        F.when(p.contains("month") | p.contains("day"), "This_year")
        .when(p.contains("year") & (p.contains("1") | p.contains("a")), "Last_year")
        .otherwise("Before_last_year")
    )


def age_bucket_order(year) -> Column:
    """Chart position 1-3 of a posting-age bucket, NULL if unknown."""
    pos = F.array_position(F.array(*[F.lit(b) for b in AGE_BUCKETS]), _col(year))
    return F.nullif(pos, F.lit(0)).cast("long")


def locality_class(airport, railway, mean_unit_price) -> Column:
    """Class of a locality from its transport distances and mean unit price."""
    a, r, m = _col(airport), _col(railway), _col(mean_unit_price)
    near = (a < 50) & (r < 20)
    return (
        F.when(near & (m > 15000), "1 -> upper_class")
        .when(near, "2 -> mid_class")
        .when(r < 35, "3 -> lower_class")
        .otherwise("4 -> Village")
    )


def builder_tier(listing_count, rating) -> Column:
    """Builder tier from listing volume and rating; NULL rating is a rookie."""
    n, r = _col(listing_count), _col(rating)
    return (
        F.when((n > 50) & (r > 3), "experienced_builder")
        .when((n > 5) & (r > 2), "upcoming_builder")
        .otherwise("rookie_builder")
    )
