"""Corpus jobs over a folder of tables: documents, pages, embeddings, benchmark items and labels.

Each job applies one operator of this package to a whole table and
returns its result as plain columns, texts and token ids as digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haveli.llm.byte_bpe import decode_tokens, encode_texts
from haveli.llm.decontamination import find_benchmark
from haveli.llm.html_extraction import extract_main_text
from haveli.llm.html_extraction import train as train_pages
from haveli.llm.language_id import identify
from haveli.llm.language_id import train as train_languages
from haveli.llm.packing import pack
from haveli.llm.secret_scan import known_words, scan, starter_findings
from haveli.llm.secret_scan import train as train_secrets
from haveli.llm.simhash import near_duplicates
from haveli.llm.substring_dedup import remove_repeats
from haveli.llm.toxicity import ToxicityModel, score_toxicity
from haveli.llm.toxicity import train as train_toxicity
from haveli.llm.url_filter import judge_urls
from haveli.llm.vector_codes import compress
from haveli.llm.vector_search import nearest_vectors
from haveli.operators.joins import join_aggregate

#: Verdicts that hold whatever the pages are like: a domain with its subdomains, and the start of a path.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's words that lie in benchmark passages, and a digest of the items concerned."""
    found = find_benchmark(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """The model fitted to the labelled documents outside the held-out fold."""
    labels = _table(spark, source_dir, "labels").where(~_in_fold(5, 0))
    return train_toxicity(_table(spark, source_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of being toxic, by a model that never saw the held-out fold."""
    found = score_toxicity(_table(spark, source_dir, "documents"), toxicity_model(spark, source_dir))
    return found.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    return pack(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, by a model that never saw the held-out fold."""
    documents = _table(spark, source_dir, "documents")
    found = identify(documents, train_languages(documents.where(~_in_fold(4, 2))))
    return found.select("doc_id", _in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's words that remain once passages of 35 words or more that repeat are gone."""
    found = remove_repeats(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page's article text."""
    pages = _table(spark, source_dir, "pages")
    found = extract_main_text(pages.withColumn("page", F.struct("page_id", "url")), "page", weights=train_pages(pages))
    return found.select("page.*", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL and what pages under the same template are like."""
    return judge_urls(_table(spark, source_dir, "pages"), URL_RULES, html="html")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each finding in a document, judged; the values themselves only as digests."""
    documents = _table(spark, source_dir, "documents")
    found = scan(documents, train_secrets(starter_findings(spark), known_words(documents)))
    return found.select(
        "document.doc_id", "name", F.sha2("value", 256).alias("value_sha256"), "probability", "secret"
    )


def tokenized_documents(spark: SparkSession, source_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to.

    ``ranks`` is the path of a rank file, by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decode_tokens(encode_texts(_table(spark, source_dir, "documents"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's code, how far it is from the vector, and that error summed over its label."""
    vectors = _table(spark, source_dir, "embeddings").withColumn("row", F.struct("vec_id", "label"))
    found = compress(vectors, "row")
    rows = found.codes.select("id.*", "code", "error")
    rows = join_aggregate(rows, rows.groupBy("label").agg(F.sum("error").alias("label_error")), ["label"])
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    components = ",".join(map(str, found.codebooks.reshape(-1).tolist()))
    return rows.select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )
