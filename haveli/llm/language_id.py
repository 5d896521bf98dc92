"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.llm.arrays import slices

UNKNOWN = "und"
_SPACE = 32


class LanguageModel(NamedTuple):
    """``log_probability[l, b]`` of trigram bucket b in language l, and each language's log prior."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space for what isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else _SPACE for i in range(0x110000)], np.uint32)


def trigrams(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts in a row, the n + 1 offsets of the texts, and which texts have a letter.

    Anything between letters counts as one space, as do a text's ends.
    """
    ends = np.cumsum([len(t) + 2 for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    letters = _letters()[np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)]
    blank = letters == _SPACE
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[starts] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    letters = letters[keep]
    starts, ends = kept[starts], kept[ends]
    mixed = letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B) ^ letters[2:] * np.uint32(0xC2B2AE35)
    mixed = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(8)) % np.uint32(buckets)
    # Drop the trigrams that lie across two texts.
    inner = np.ones(len(mixed), bool)
    for back in (1, 2):
        across = ends[:-1] - back
        inner[across[(across >= 0) & (across < len(mixed))]] = False
    sizes = np.maximum(ends - starts - 2, 0)
    seen = np.concatenate([[0], np.cumsum(~blank)])
    at = np.concatenate([[0], np.cumsum([len(t) + 2 for t in texts])])
    return mixed[inner], np.concatenate([[0], np.cumsum(sizes)]), seen[at[1:]] > seen[at[:-1]]


def train(documents: DataFrame, text: str = "text", lang: str = "lang", buckets: int = 8192) -> LanguageModel:
    """Count trigrams over all rows with a text and a language.

    Tasks add up their own counts, so at most ``buckets`` numbers for each
    language leave a task, and as many reach the driver in all.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, "text", 2 << 20):
            names = np.array(part.column("lang").to_pylist())
            found, offsets, _ = trigrams(part.column("text").to_pylist(), buckets)
            row = np.repeat(np.arange(len(names)), np.diff(offsets))
            for name in np.unique(names):
                total = totals.setdefault(str(name), np.zeros(buckets + 1, np.int64))
                total[:-1] += np.bincount(found[(names == name)[row]], minlength=buckets)
                total[-1] += (names == name).sum()
        for name, total in totals.items():
            at = np.flatnonzero(total)
            columns = [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    rows = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), buckets + 1))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"]] = counts["n"]
    smooth = table[:, :-1] + 0.5
    prior = table[:, -1]
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.log(prior / max(prior.sum(), 1)))


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row: the likeliest language of the whole text and its probability.

    A null text, one without a letter, or a model without languages gives
    ``und`` and score 0. Texts that fit two languages equally go to the
    first in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for part in slices(batches, "text", 2 << 20):
            found, offsets, lettered = trigrams(part.column("text").fill_null("").to_pylist(), known.log_probability.shape[1])
            likely = np.zeros((len(known.languages), len(lettered)))
            for scores, table in zip(likely, known.log_probability):
                scores[:] = np.diff(np.concatenate([[0], np.cumsum(table[found])])[offsets])
            best, score = np.full(len(lettered), len(known.languages)), np.zeros(len(lettered))
            if known.languages:
                likely += known.log_prior[:, None]
                top = likely.max(axis=0)
                best[lettered] = likely.argmax(axis=0)[lettered]
                score[lettered] = (1 / np.exp(likely - top).sum(axis=0))[lettered]
            columns = [part.column("id"), pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
