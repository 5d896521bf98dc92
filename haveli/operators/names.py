"""One agreed name for localities whose names are misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haveli.sources.scratch import Scratch


def _spaced(c: str) -> Column:
    """White space runs as one space, none at the ends."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def _without_each_character(name: str) -> Column:
    """The name, and the name without its first, second, ... character. Names one edit apart share one of them."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substr(F.col(name), i + 1))
    )
    return F.when(F.length(name) == 0, F.array(F.lit(""))).otherwise(F.array_distinct(F.array_append(shorter, F.col(name))))


def _neighbours_swapped(name: str) -> Column:
    """All names that differ from this one by two neighbouring characters in each other's place."""
    c = F.col(name)
    swapped = F.transform(
        F.sequence(F.lit(1), F.length(name) - 1),
        lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1, F.lit(1)), F.substr(c, i, F.lit(1)), F.substr(c, i + 2)),
    )
    return F.when(F.length(name) > 1, swapped).otherwise(F.array().cast("array<string>"))


def name_corrections(names: DataFrame, heavier: int = 10) -> DataFrame:
    """(city, name, better): the heaviest name of the same city one edit away and ``heavier`` times as heavy.

    ``names`` has (city, name, weight). An edit inserts, removes or
    replaces a character or swaps two neighbours; digits must agree, so
    ``Sector 12`` never becomes ``Sector 13``. Only names that share a
    shortened form are compared.
    """
    keyed = names.withColumn("part", F.explode(_without_each_character("name")))
    others = keyed.where("weight > 0").select(
        F.col("city").alias("other_city"), F.col("part").alias("other_part"), F.col("name").alias("better"), F.col("weight").alias("other_weight")
    )
    pairs = keyed.join(others, [F.col("city") == F.col("other_city"), F.col("part") == F.col("other_part")])
    pairs = pairs.where((F.col("name") != F.col("better")) & (F.col("other_weight") >= heavier * F.col("weight")))
    digits = [F.regexp_replace(c, r"\P{Nd}", "") for c in ("name", "better")]
    one_edit = (F.levenshtein("name", "better") == 1) | F.array_contains(_neighbours_swapped("name"), F.col("better"))
    best = F.min_by("better", F.struct(-F.col("other_weight"), F.col("better")))
    return pairs.where((digits[0] == digits[1]) & one_edit).groupBy("city", "name").agg(best.alias("better"))


def resolve_locality_names(localities: DataFrame, listings: DataFrame) -> DataFrame:
    """Every locality with the agreed spelling of its name.

    A name is weighed by its distinct scraped listings. One that is a
    slip of a much heavier name in the same city is corrected to it, and
    further if that one is corrected too. Case and extra spaces don't set
    names apart; the agreed name is written as at its smallest locality id.
    """
    work = Scratch(localities.sparkSession, "locality-names")
    scraped = listings.select("property_id", "listed_at", "locality_id").where("locality_id IS NOT NULL").distinct()
    weights = scraped.groupBy("locality_id").agg(F.count("*").alias("weight"))
    named = localities.select(
        "locality_id", "locality_name", F.lower(_spaced("city_name")).alias("city"), _spaced("locality_name").alias("spelling")
    ).withColumn("name", F.lower("spelling"))
    names = named.join(weights, "locality_id", "left").groupBy("city", "name").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"), F.min_by("spelling", "locality_id").alias("spelling")
    )
    names = work.write("names", names)
    links = work.write("links", name_corrections(names.drop("spelling")))
    while True:  # each round doubles how far a link leads; weights grow tenfold at each step, so rounds are few
        onward = links.select("city", F.col("name").alias("better"), F.col("better").alias("further"))
        found = links.join(onward, ["city", "better"], "left")
        if found.where("further IS NOT NULL").isEmpty():
            break
        links = work.write("links", found.select("city", "name", F.coalesce("further", "better").alias("better")))
    agreed = links.join(names.select("city", F.col("name").alias("better"), "spelling"), ["city", "better"])
    own = names.select("city", "name", F.col("spelling").alias("own_spelling"))
    agreed = own.join(agreed.select("city", "name", "spelling"), ["city", "name"], "left")
    return named.drop("spelling").join(agreed, ["city", "name"]).select(
        "locality_id",
        "locality_name",
        F.coalesce("spelling", "own_spelling").alias("agreed_name"),
        F.col("spelling").isNotNull().alias("corrected"),
    )
