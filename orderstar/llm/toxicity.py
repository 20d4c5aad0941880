"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: unlabelled text is a mixture with a
known share of toxic documents (the class prior).  The risk of calling it clean
is corrected by what the toxic examples contribute to it, and held at zero or
above so the model cannot overfit the examples.  The classifier is linear over
the presence of words and is trained with numpy on bounded samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.columns import unit_interval

_WORD = re.compile(r"[^\W\d_]+")


def vocabulary(text: str | None) -> set[str]:
    """Distinct lower-cased letter sequences of a text."""
    return set(_WORD.findall(text.lower())) if text else set()


@dataclass
class ToxicityModel:
    """Weights of the words that matter, and the offset."""

    weights: dict[str, float] = field(default_factory=dict)
    offset: float = -4.0

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & vocabulary(text)
        z = self.offset + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train_nonnegative(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray, n_words: int, prior: float,
                      steps: int = 1000, rate: float = 0.05, ridge: float = 1e-5) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk; (``rows``, ``words``) list the words present in each document.

    With logistic loss the risk is ``prior * R(toxic as toxic)`` plus
    ``max(0, R(unlabelled as clean) - prior * R(toxic as clean))``.  When the
    second part falls below zero, the step undoes it instead of descending.
    """
    n = len(toxic)
    w, b = np.zeros(n_words), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(n_words + 1), np.zeros(n_words + 1)
    n_toxic, n_rest = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        z = b + np.bincount(rows, w[words], n)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        gap = as_clean[~toxic].sum() / n_rest - prior * as_clean[toxic].sum() / n_toxic
        clean = np.where(toxic, -prior / n_toxic, 1 / n_rest) * p
        pull = np.where(toxic, -prior / n_toxic * (1 - p), 0) + clean if gap >= 0 else -clean
        grad = np.r_[np.bincount(words, pull[rows], n_words) + ridge * w, pull.sum()]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, b


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([sorted(vocabulary(t.as_py())) for t in batch.column(1)], pa.list_(pa.string()))], ["toxic", "words"])


def train_toxicity_model(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text",
                         most_toxic: int = 4000, most_unlabelled: int = 20000, least_toxic: int = 3) -> ToxicityModel:
    """Fit on at most about ``most_toxic`` confirmed and ``most_unlabelled`` unlabelled texts.

    ``toxic_ids`` lists the ids of confirmed toxic documents, ``prior`` is the
    share of toxic documents in the corpus.  The draw follows a hash of the text,
    so repeated runs agree.  Copies count as one text and null texts as none, or
    either could fill the sample.  Words enter when ``least_toxic`` toxic examples
    hold them.  Without any example every text scores low.
    """
    known = toxic_ids.select(F.col(id_col)).distinct().withColumn("toxic", F.lit(True))
    marked = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    toxic, rest = marked.join(known, id_col), marked.withColumn("toxic", F.lit(False))
    n_toxic, n_rest = (rows.select("hash").distinct().count() for rows in (toxic, rest))
    if not n_toxic:
        return ToxicityModel()
    draw = unit_interval(F.col("hash"))
    drawn = (toxic.where(draw <= most_toxic / n_toxic).select("toxic", "text").distinct()
             .unionByName(rest.where(draw <= most_unlabelled / n_rest).select("toxic", "text").distinct()))
    table = drawn.mapInArrow(_words, "toxic boolean, words array<string>").toArrow()
    is_toxic = np.array(table["toxic"], bool)
    lists = table["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    codes, names = np.array(coded.indices), coded.dictionary
    rows = np.repeat(np.arange(len(is_toxic)), np.array(lists.value_lengths()))
    in_toxic = np.bincount(codes[is_toxic[rows]], minlength=len(names))
    in_rest = np.bincount(codes[~is_toxic[rows]], minlength=len(names))
    # A word counts if toxic documents account for most of the documents that hold it.
    share = prior * (in_toxic / max(is_toxic.sum(), 1)) / ((in_rest + 1) / max((~is_toxic).sum(), 1))
    chosen = np.flatnonzero((in_toxic >= least_toxic) & (share > 0.5))
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[codes] >= 0
    weights, offset = train_nonnegative(rows[keep], place[codes[keep]], is_toxic, len(chosen), prior)
    return ToxicityModel(dict(zip(names.take(pa.array(chosen)).to_pylist(), weights.tolist(), strict=True)), offset)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.value.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every whole text; null and empty texts get the base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(_score(shared), f"id {kind}, score double").withColumnRenamed("id", id_col)


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split that no text influences (a null id counts as empty)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor
