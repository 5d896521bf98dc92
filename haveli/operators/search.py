"""Free-text search over listing descriptions, from an inverted index that is stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haveli.operators.cleaning import latest_listing_per_property

POSTINGS, WORDS, TOTALS = "listing_search_postings", "listing_search_words", "listing_search_totals"


def words_of(text: str) -> Column:
    """Runs of letters, marks and digits in lower case; NULL has none."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1), F.array().cast("array<string>"))


def write_search_index(listings: DataFrame, store) -> None:
    """Index the newest description of every property, replacing the previous index.

    Stored are the words of each description with their counts, sorted by
    word so that a search reads few of them; the descriptions that hold
    each word; and the number and mean length of descriptions.
    """
    latest = latest_listing_per_property(listings).select("property_id", words_of("description").alias("words"))
    latest = latest.where(F.size("words") > 0).withColumn("words_in_text", F.size("words"))
    postings = latest.withColumn("word", F.explode("words")).groupBy("word", "property_id", "words_in_text")
    postings = postings.agg(F.count("*").alias("times"))
    store.write(POSTINGS, postings.repartitionByRange("word", "property_id").sortWithinPartitions("word", "property_id"))
    postings = store.read(POSTINGS)
    store.write(WORDS, postings.groupBy("word").agg(F.count("*").alias("texts")))
    # Every occurrence is in the postings, so descriptions need not be read again for their mean length.
    texts = postings.groupBy("property_id").agg(F.first("words_in_text").alias("n"))
    store.write(TOTALS, texts.agg(F.count("*").alias("all_texts"), F.avg("n").alias("mean_words")))


def search_listings(spark: SparkSession, searches: list[str], store, best: int = 20) -> DataFrame:
    """The ``best`` most relevant properties for each search, from the stored index alone.

    Relevance is BM25 over the search's different words: rare words and
    repeated ones count more, long descriptions less. Properties without
    any of the words aren't found. Word order, case and repeats in a search
    don't matter.
    """
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = wanted.select("search", F.explode(F.array_distinct(words_of("search"))).alias("word"))
    words = [r.word for r in wanted.select("word").distinct().collect()]  # as many as the caller's searches hold
    postings, texts = (store.read(name).where(F.col("word").isin(words)) for name in (POSTINGS, WORDS))
    found = postings.join(F.broadcast(wanted.join(texts, "word")), "word").crossJoin(F.broadcast(store.read(TOTALS)))
    rarity = F.ln(1 + (F.col("all_texts") - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    length = F.col("words_in_text") / F.col("mean_words")
    part = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * length)
    scores = found.groupBy("search", "property_id").agg(F.round(F.sum(part), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "property_id")
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("search", "rank", "property_id", "score")


SEARCH_LISTINGS_SQL = r"""
WITH s AS (SELECT unnest(['lake view near metro station', 'vastu compliant house with garden',
                          'luxury penthouse with gym and pool']) AS search),
q AS (SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word FROM s),
l AS (SELECT DISTINCT ON (property_id) property_id, description FROM listings ORDER BY property_id, listed_at DESC),
d AS (SELECT property_id, regexp_extract_all(lower(description), '[\p{L}\p{M}\p{Nd}]+') AS words FROM l),
t AS (SELECT property_id, words, len(words) AS size FROM d WHERE len(words) > 0),
a AS (SELECT count(*) AS texts, avg(size) AS mean FROM t),
p AS (SELECT property_id, size, unnest(words) AS word FROM t),
f AS (SELECT property_id, size, word, count(*) AS times FROM p GROUP BY ALL),
n AS (SELECT word, count(*) AS holding FROM f GROUP BY 1),
r AS (SELECT q.search, f.property_id,
             round(sum(ln(1 + (a.texts - n.holding + 0.5) / (n.holding + 0.5))
                       * 2.2 * f.times / (f.times + 0.3 + 0.9 * f.size / a.mean)), 6) AS score
      FROM q JOIN f ON q.word = f.word JOIN n ON n.word = f.word CROSS JOIN a GROUP BY 1, 2)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, property_id) AS INTEGER) AS rank, property_id, score
FROM r QUALIFY rank <= 20
"""
