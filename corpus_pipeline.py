"""Turning a folder of documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns
those it keeps, with the same columns; the last returns the pieces of the
sequences. Results between stages are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haveli.llm.decontamination import benchmark_searches
from haveli.llm.jobs import toxicity_model
from haveli.llm.packing import pack
from haveli.llm.secret_scan import known_words, redact, starter_findings, train
from haveli.llm.simhash import near_duplicates
from haveli.llm.toxicity import toxicity_score
from haveli.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic. A null text is judged like an empty one."""
    return docs.where(toxicity_score(toxicity_model(spark, sf_dir), spark)(F.col("text")) < 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    An id may be repeated or missing, so documents are told apart by their
    id and a hash of their text; one with an id goes before one without.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    kept = near_duplicates(rows, "key").where("key = component_id").select("key").distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage. A null or empty text has none and stays."""
    found = [search(F.col("text")) for search in benchmark_searches(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))]
    return docs.where(F.size(F.flatten(F.array(*[f["spans"] for f in found]))) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark. A null text stays null."""
    clean = redact(docs, train(starter_findings(spark), known_words(docs)), path="source")
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of at most 4096 tokens. A null text is an end token alone."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    work = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.write(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return docs
