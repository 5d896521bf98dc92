"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on toxic text, one on
ordinary text. A window of a document that the toxic dictionary
compresses better by some bytes resembles toxic text. How many windows
do so by how much is weighed into a probability.

Both dictionaries share common words, so they differ on a window only
for what sets toxic text apart: words with letter sequences found in
significantly more toxic documents than chance would have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haveli.llm.arrays import slices
from haveli.sources.scratch import Scratch

_NO_LETTERS = re.compile(r"[\W\d_]+")
_GRAM, _BUCKETS = 5, 1 << 20
_LEAST, _MOST = -3, 10


class ToxicityModel(NamedTuple):
    """Raw dictionary contents and the weights of a document's window counts."""

    toxic: bytes
    ordinary: bytes
    window: int
    weights: np.ndarray


def windows(text: str | None, size: int) -> list[bytes]:
    """The whole text in lower case, letters only, cut at spaces into windows of at most about ``size`` bytes."""
    data = b" " + _NO_LETTERS.sub(" ", (text or "").lower()).strip().encode() + b" "
    out, at = [], 0
    while len(data) - at > size + 1:
        cut = data.rfind(b" ", at + 1, at + size)
        # Windows share the space between them; a word that is longer than a window is cut.
        out.append(data[at : cut + 1] if cut > 0 else data[at : at + size])
        at = cut if cut > 0 else at + size
    out.append(data[at:])
    return out


def _lengths(content: bytes, texts: list[bytes]) -> np.ndarray:
    own = dict(window_log=17, hash_log=16, chain_log=16, strategy=zstd.STRATEGY_LAZY2, min_match=4)
    setting = zstd.ZstdCompressionParameters(**own, write_content_size=0, write_dict_id=0)
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=setting)
    compress = zstd.ZstdCompressor(compression_params=setting, dict_data=dictionary).compress
    return np.fromiter((len(compress(t)) for t in texts), np.int64, len(texts))


def features(texts: list[str | None], toxic: bytes, ordinary: bytes, window: int) -> np.ndarray:
    """For each text, how many of its windows, and which share, the toxic dictionary shortens by 1, 2, ... bytes more."""
    cut = [windows(t, window) for t in texts]
    flat = [w for own in cut for w in own]
    gain = np.clip(_lengths(ordinary, flat) - _lengths(toxic, flat), _LEAST, _MOST) - _LEAST
    bins = _MOST - _LEAST + 1
    row = np.repeat(np.arange(len(texts)), [len(own) for own in cut])
    counts = np.bincount(row * bins + gain, minlength=len(texts) * bins).reshape(-1, bins)
    n = counts.sum(axis=1, keepdims=True)
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1 - _LEAST : _MOST - _LEAST - 1]
    return np.hstack([np.log1p(above), 10 * above / n, np.log(n), np.ones_like(n)])


def _grams(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the letter sequences within words, a word's ends included, and where each begins."""
    letters = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    at = np.arange(max(0, len(letters) - _GRAM + 1))
    for inner in range(1, _GRAM - 1):
        at = at[letters[at + inner] != 32]
    mixed = np.zeros(len(at), np.uint64)
    for i in range(_GRAM):
        mixed = (mixed + letters[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(_BUCKETS)).astype(np.int64), at


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(weights)), slope)
    return weights


def fit(texts: list[str], labels: list[int], window: int = 64, common_words: int = 4000) -> ToxicityModel:
    """Train on labelled texts (1 is toxic). Without both kinds, every text scores the share of toxic ones, or 0."""
    y = np.array(labels, float)
    lines = [f" {_NO_LETTERS.sub(' ', t.lower()).strip()} " for t in texts]
    seen = np.zeros((2, _BUCKETS))
    for line, label in zip(lines, labels):
        seen[int(label), np.unique(_grams(line)[0])] += 1
    # Toxic documents with a sequence beyond the expected number, in standard deviations.
    expected = seen.sum(axis=0) * (y.mean() if len(y) else 0.0)
    marked = (seen[1] - expected) / np.sqrt(expected + 1) >= 6
    toxic, ordinary = Counter(), Counter()
    for line, label in zip(lines, labels):
        if label:
            buckets, at = _grams(line)
            toxic.update({line[line.rfind(" ", 0, i + 2) + 1 : line.find(" ", i + 2)] for i in at[marked[buckets]].tolist()})
        else:
            ordinary.update(set(line.split()))
    telling = [w for w, n in toxic.most_common(1500) if n > 1]
    # What both share comes last and lies equally far from a window in both, so ordinary windows
    # get the same length from either.
    common = f" {' '.join(reversed([w for w, _ in ordinary.most_common(common_words)]))} "
    model = ToxicityModel(f" {' '.join(reversed(telling))}{common}".encode(), common.encode(), window, np.zeros(0))
    x = features(texts, model.toxic, model.ordinary, window) if len(texts) else np.zeros((0, 1))
    share = y.mean() if len(y) else 0.0
    if not 0 < share < 1:
        weights = np.zeros(features([""], model.toxic, model.ordinary, window).shape[1])
        weights[-1] = 30 * (2 * share - 1)
        return model._replace(weights=weights)
    return model._replace(weights=_logistic(x, y))


def train(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows_per_label: int = 2500,
    most_chars: int = 20_000,
) -> ToxicityModel:
    """Fit on a bounded sample: about ``rows_per_label`` documents of each label, chosen by a hash of their ids.

    ``labels`` has ids and labels. Texts longer than ``most_chars`` aren't
    used for training, so the sample has a fixed largest size. Rows
    without a text or label are left out. Scores are probabilities for the
    mix of all labels, whatever the sample's.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    sizes = {r.label: r["count"] for r in known.where("label IN (0, 1)").groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    wanted = [(F.col("label") == n) & (part < rows_per_label / size) for n, size in sizes.items()]
    sample = Scratch(documents.sparkSession, "toxicity").write("sample", known.where(reduce(or_, wanted, F.lit(False))))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where(F.length("text") <= most_chars)
    found = rows.join(sample, "id").select("text", "label").toPandas()
    model, drawn = fit(found["text"].tolist(), found["label"].tolist()), found["label"].value_counts()
    if len(drawn) == 2:
        # The sample may hold a larger share of toxic documents than there are; the last weight is the constant.
        model.weights[-1] += np.log(sizes[1] / sizes[0]) - np.log(drawn[1] / drawn[0])
    return model


def toxicity_score(model: ToxicityModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the whole text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        known, scores = shared.value, [np.zeros(0)]
        for part in slices([pa.record_batch([texts], ["text"])], "text"):
            x = features(part.column("text").to_pylist(), known.toxic, known.ordinary, known.window)
            scores.append(1 / (1 + np.exp(-np.clip(x @ known.weights, -30, 30))))
        return pa.array(np.concatenate(scores))

    # Not "deterministic", so that Spark doesn't score again for each use.
    return F.arrow_udf(score, "double").asNondeterministic()


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) for every row: the probability that the whole text is toxic. A null text counts as empty."""
    score = toxicity_score(model, documents.sparkSession)
    return documents.select(F.col(id_column), score(F.col(text)).alias("score"))
