"""What drives unit prices: the effect of each attribute with everything else equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["city_name", "property_type", "property_status", "is_furnished", "number_of_bhk"]
DISTANCES = ["distance_from_airport", "distance_from_railway"]


def solve_effects(products: np.ndarray, right: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Least-squares coefficients from X'X and X'y; NaN for those that the rows don't determine."""
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    free = values <= tolerance * max(values.max(), 1.0)
    kept = vectors[:, ~free]
    found = kept @ ((kept.T @ (right / scale)) / values[~free]) / scale
    found[(np.abs(vectors[:, free]) > 1e-6).any(axis=1)] = np.nan
    return found


def unit_price_drivers(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Percentage by which each attribute value, and each kilometre of distance, changes the unit price.

    An ordinary least-squares fit of the logarithm of unit prices. Values
    are compared in lower case without spaces around them. Each attribute's
    most frequent value is its base, with effect 0. An effect that the rows
    don't determine is NULL.

    Spark sums products of terms for each combination of attribute values
    and then for each pair of values, so only as many numbers as there are
    pairs of values are solved at the end, whatever the number of rows.
    """
    spark = listings.sparkSession
    rows = listings.join(localities, "locality_id").where("price_per_unit_area > 0").dropna(subset=DISTANCES)
    text = {c: F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ATTRIBUTES}
    rows = rows.dropDuplicates(["property_id", "listed_at"]).select(
        *[v.alias(c) for c, v in text.items()], F.ln("price_per_unit_area").alias("y"), *[F.col(c).alias(a) for c, a in zip(DISTANCES, "ar")]
    )
    schema = "attribute string, value string, listing_rows long, effect_pct double"
    means = rows.agg(*[F.avg(c).alias(c) for c in "yar"]).first()
    if means.y is None:
        return spark.createDataFrame([], schema)
    rows = rows.withColumns({c: F.col(c) - F.lit(means[c]) for c in "yar"})  # keeps sums of squares exact enough
    sums = {"n": F.lit(1), **{c: F.col(c) for c in "yar"}}
    sums |= {p: F.col(p[0]) * F.col(p[1]) for p in ("aa", "ar", "rr", "ay", "ry")}
    cells = rows.groupBy(*ATTRIBUTES).agg(*[F.sum(v).alias(f"sum_{k}") for k, v in sums.items()])
    term = lambda name, value: F.struct(F.lit(name).alias("attribute"), value.cast("string").alias("value"))
    terms = F.array(term("", F.lit(None)), *[term(c, F.col(c)) for c in ATTRIBUTES])
    pairs = cells.withColumn("one", F.explode(terms)).withColumn("two", F.explode(terms)).groupBy("one", "two")
    pairs = pairs.agg(*[F.sum(f"sum_{k}").alias(k) for k in sums]).collect()

    own = {tuple(p.one): p for p in pairs if p.one == p.two}
    bases = {c: min((k for k in own if k[0] == c), key=lambda k: (-own[k].n, k[1] is not None, k[1] or "")) for c in ATTRIBUTES}
    place = {k: i for i, k in enumerate(k for k in own if k not in bases.values())}
    size, whole = len(place), own["", None]
    products, right = np.zeros((size + 2, size + 2)), np.zeros(size + 2)
    for p in pairs:
        if tuple(p.one) in place and tuple(p.two) in place:
            products[place[tuple(p.one)], place[tuple(p.two)]] = p.n
    for k, i in place.items():
        products[i, size:] = products[size:, i] = own[k].a, own[k].r
        right[i] = own[k].y
    products[size:, size:] = [[whole.aa, whole.ar], [whole.ar, whole.rr]]
    right[size:] = whole.ay, whole.ry
    effects = [None if np.isnan(e) else float(np.expm1(e) * 100) for e in solve_effects(products, right)]
    found = [(*k, own[k].n, 0.0 if k in bases.values() else effects[place[k]]) for k in own if k[0]]
    found += [(c, None, whole.n, e) for c, e in zip(DISTANCES, effects[size:])]
    return spark.createDataFrame(found, schema)
