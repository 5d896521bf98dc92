"""Finding one project posted as several properties.

``duplicate_property_groups`` links properties through shared keys and
closes the links transitively (connected components).
``near_duplicate_listings`` finds pairs of properties in one locality
whose descriptions are nearly the same (MinHash LSH, then exact Jaccard).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.operators.components import connected_components
from haveli.sources.scratch import Scratch


def _link_keys(listings: DataFrame) -> DataFrame:
    """(property_id, key) edges: a name within a locality, or a project link."""
    name = F.lower(F.trim(F.col("property_name")))
    by_name = listings.where(F.col("locality_id").isNotNull() & (name != "")).select(
        "property_id", F.concat_ws("\u0001", F.lit("n"), F.col("locality_id").cast("string"), name).alias("key")
    )
    by_url = listings.where(F.col("project_url").isNotNull()).select(
        "property_id", F.concat(F.lit("u\u0001"), F.col("project_url")).alias("key")
    )
    return by_name.unionByName(by_url).distinct()


def duplicate_property_groups(
    listings: DataFrame, work_dir: str | None = None, max_rounds: int | None = None
) -> DataFrame:
    """Property ids in components of two or more, linked by name within a locality or by link.

    Two properties are linked when rows of each share a non-NULL locality
    and the same trimmed, case-folded, non-empty name, or share a non-NULL
    project link. ``component_id`` is the smallest id in the component.
    Every property is linked to the smallest one under its key, so a key
    shared by very many properties costs one row for each, not for each
    pair.
    """
    work = Scratch(listings.sparkSession, "duplicate-properties", work_dir)
    keys = work.write("keys", _link_keys(listings))
    first = work.write("first", keys.groupBy("key").agg(F.min("property_id").alias("b")))
    links = keys.join(first, "key").select(F.col("property_id").alias("a"), "b")
    groups = connected_components(links, max_rounds=max_rounds)
    sizes = work.write("sizes", groups.groupBy("component").agg(F.count("*").alias("component_size")))
    work.drop("keys")
    work.drop("first")
    return groups.join(sizes, "component").select(
        F.col("node").alias("property_id"), F.col("component").alias("component_id"), "component_size"
    )


def word_set_members(listings: DataFrame, min_words: int = 5) -> DataFrame:
    """(property_id, locality_id, set_id, words): each property's distinct description word sets.

    A word set is the distinct lower-cased words of a description split
    on white space; sets with fewer than ``min_words`` words and rows
    without a locality are left out. ``set_id`` identifies a word set
    within a locality, so copies of one text share it. Repeated rows are
    kept here; callers de-duplicate on ``set_id`` or (``set_id``,
    ``property_id``), which shuffles ids rather than word arrays.
    """
    words = F.array_remove(F.array_distinct(F.split(F.lower(F.col("description")), r"\s+")), "")
    rows = listings.where(F.col("locality_id").isNotNull() & F.col("description").isNotNull()).select(
        "property_id", "locality_id", F.array_sort(words).alias("words")
    )
    rows = rows.where(F.size("words") >= min_words)
    text = F.concat_ws(" ", F.col("locality_id").cast("string"), "words")
    return rows.withColumn("set_id", F.unhex(F.md5(text)))


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def _bands_of(bands: int, rows_per_band: int, seed: int):
    """For batches of (key, locality, hashes of a set's words): a row with the set's sketch for each MinHash band."""
    factors, shifts = np.random.default_rng(seed).integers(0, 1 << 64, (2, bands, rows_per_band), np.uint64)
    factors |= np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = batch.column("hashes")
            starts = hashes.offsets.to_numpy()[:-1] - hashes.offsets[0].as_py()
            words = hashes.flatten().to_numpy().view(np.uint64)
            sketch = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), starts).view(np.int64)
            kept = [batch.column("key"), pa.array(sketch), batch.column("n")]
            place = batch.column("locality_id").to_numpy().view(np.uint64)
            for band in range(bands):
                bucket = _mixed(place + np.uint64(band))
                for factor, shift in zip(factors[band], shifts[band]):
                    bucket = _mixed(bucket ^ np.minimum.reduceat(words * factor + shift, starts))
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), *kept], ["bucket", "key", "sketch", "n"])

    return run


def _candidates(sets: DataFrame, threshold: float, bands: int, rows_per_band: int, seed: int) -> DataFrame:
    """Pairs (key_a, key_b) of sets that share a MinHash band and may be similar enough.

    A set's sketch has 64 bits, each telling whether an odd number of its
    words fall there. Two sketches differ in no more bits than the sets do
    in words, so most pairs that share a band by chance are dismissed at
    once, and none that qualifies.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")
    rows = sets.select("key", "locality_id", F.size("words").alias("n"), hashes)
    rows = rows.mapInArrow(_bands_of(bands, rows_per_band, seed), "bucket long, key long, sketch long, n int")
    a, b = (rows.withColumnsRenamed({c: f"{c}_{side}" for c in ("key", "sketch", "n")}) for side in "ab")
    most = (F.col("n_a") + F.col("n_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    # Bands have many times the rows of the sets, which the planner can't know: it might broadcast them.
    pairs = a.join(b.hint("merge"), "bucket").where("key_a < key_b")
    pairs = pairs.where(F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= most)
    return pairs.where(F.abs(F.col("n_a") - F.col("n_b")) <= most).select("key_a", "key_b").distinct()


def near_duplicate_listings(
    listings: DataFrame,
    threshold: float = 0.8,
    bands: int = 20,
    rows_per_band: int = 5,
    seed: int = 17,
    min_words: int = 5,
) -> DataFrame:
    """Pairs of different properties in one locality with description Jaccard ≥ ``threshold``.

    Candidates come from MinHash LSH: word sets whose signatures agree on
    all rows of any band, within the same locality. With 20 bands of 5
    rows a pair at similarity 0.8 is a candidate with probability above
    0.999 (1 − (1 − 0.8⁵)²⁰). Every candidate is checked with the exact Jaccard similarity,
    so every returned pair qualifies and reports its exact value (the
    largest over the two properties' rows). Properties sharing an
    identical word set are paired directly at similarity 1. Set members
    are kept as rows and joined, never gathered into one array, so a text
    copied by very many properties is not collected in one task.
    Descriptions are read and split once: the word sets and their owners
    are written to the shared folder.
    """
    work = Scratch(listings.sparkSession, "near-duplicates")
    members = work.write("members", word_set_members(listings, min_words))
    sets = members.select("locality_id", "set_id", "words").dropDuplicates(["set_id"])
    sets = work.write("sets", sets.withColumn("key", F.xxhash64("set_id")))
    owners = work.write("owners", members.select("set_id", "property_id").distinct())
    work.drop("members")
    # The candidates are few: once written, their size is known and the sets needn't be shuffled to meet them.
    cand = work.write("candidates", _candidates(sets, threshold, bands, rows_per_band, seed))
    sa, sb = (sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("key", "locality_id", "set_id", "words")]) for side in "ab")
    inter = F.size(F.array_intersect("words_a", "words_b"))
    jac = (inter / (F.size("words_a") + F.size("words_b") - inter)).cast("double")
    similar = (
        cand.join(sa, "key_a")
        .join(sb, "key_b")
        .where("locality_id_a = locality_id_b")
        .select("set_id_a", "set_id_b", jac.alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    similar = work.write("similar", similar)
    owner_a = owners.select(F.col("set_id").alias("set_id_a"), F.col("property_id").alias("x"))
    owner_b = owners.select(F.col("set_id").alias("set_id_b"), F.col("property_id").alias("y"))
    across = similar.join(owner_a, "set_id_a").join(owner_b, "set_id_b").select("x", "y", "jaccard")
    same_a = owners.select("set_id", F.col("property_id").alias("x"))
    same_b = owners.select("set_id", F.col("property_id").alias("y"))
    within = same_a.join(same_b, "set_id").where(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(within).where(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias("property_id_a"), F.greatest("x", "y").alias("property_id_b"), "jaccard"
    )
    return pairs.groupBy("property_id_a", "property_id_b").agg(F.max("jaccard").alias("jaccard"))


NEAR_DUPLICATE_LISTINGS_SQL = """
WITH w AS (
  SELECT property_id, locality_id,
         list_distinct(list_filter(regexp_split_to_array(lower(description), '\\s+'), lambda x: x <> '')) AS words
  FROM listings WHERE locality_id IS NOT NULL AND description IS NOT NULL),
s AS (SELECT * FROM w WHERE len(words) >= 5),
p AS (SELECT a.property_id AS property_id_a, b.property_id AS property_id_b,
             len(list_intersect(a.words, b.words)) AS i, len(a.words) AS na, len(b.words) AS nb
      FROM s a JOIN s b ON a.locality_id = b.locality_id AND a.property_id < b.property_id)
SELECT property_id_a, property_id_b, max(i / (na + nb - i)) AS jaccard
FROM p GROUP BY 1, 2 HAVING max(i / (na + nb - i)) >= 0.8
"""
