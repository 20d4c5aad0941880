"""Language identification in two steps: family first, then the language within it.

Linear support vector machines over byte n-gram counts.  One machine per family
picks the family; inside a family one machine per pair of languages separates
close relatives.  They are trained with numpy on a bounded sample of labelled
documents and applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderstar.llm.columns import unit_interval

FEATURES = 4096
UNDETERMINED = "und"
# Languages of one family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
_ONLY_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Hashed counts of 1 to 3 byte n-grams of the lower-cased letters, damped and of length 1."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass").translate(_ONLY_LETTERS), np.uint8).astype(np.uint32)
    out = np.bincount(data, minlength=FEATURES).astype(np.float32)
    out[32] = 0
    for n in (2, 3):
        if len(data) >= n:
            key = data[:len(data) - n + 1].copy()
            for k in range(1, n):
                key = key * np.uint32(0x01000193) + data[k:len(data) - n + 1 + k]
            out += np.bincount((key * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
    out = np.sqrt(out)
    return out / max(float(np.linalg.norm(out)), 1e-9)


def train_machine(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights (the last is the offset) of a squared-hinge support vector machine, classes weighing alike.

    Rows in neither class weigh nothing, which spares a copy of the others.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = (positive * (0.5 / max(positive.sum(), 1)) + negative * (0.5 / max(negative.sum(), 1))).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32)
    ahead = w.copy()
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y * share
        new = ahead + 0.25 * 2 * np.r_[slack @ x, slack.sum()] - 0.25 * ridge * ahead
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Machines for families and for pairs of languages of one family."""

    members: dict[str, list[str]] = field(default_factory=dict)
    family: dict[str, np.ndarray] = field(default_factory=dict)
    pair: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    @classmethod
    def train(cls, x: np.ndarray, langs: list[str], families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
        home = {lang: name for name, own in (families or FAMILIES).items() for lang in own}
        model, labels = cls(), np.array(langs, object)
        for lang in sorted(set(langs)):
            model.members.setdefault(home.get(lang, lang), []).append(lang)
        of = np.array([home.get(lang, lang) for lang in langs], object)
        if len(model.members) > 1:
            model.family = {name: train_machine(x, of == name, of != name) for name in model.members}
        for own in model.members.values():
            for a, b in combinations(own, 2):
                model.pair[a, b] = train_machine(x, labels == a, labels == b)
        return model

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row and a confidence from 0 to 1."""
        names = list(self.members)
        if not names:
            return [UNDETERMINED] * len(x), np.zeros(len(x))
        margins = np.stack([x @ self.family[n][:-1] + self.family[n][-1] for n in names], 1) if self.family else np.zeros((len(x), 1))
        best, langs, sure = margins.argmax(1), np.empty(len(x), object), np.full(len(x), np.inf)
        if self.family:
            top = np.sort(margins, 1)
            sure = top[:, -1] - top[:, -2]
        for k, name in enumerate(names):
            rows, own = np.flatnonzero(best == k), self.members[name]
            votes = np.zeros((len(rows), len(own)))
            least = np.full((len(rows), len(own)), np.inf)
            for a, b in combinations(range(len(own)), 2):
                w = self.pair[own[a], own[b]]
                margin = x[rows] @ w[:-1] + w[-1]
                votes[:, a] += np.tanh(margin) + (margin > 0)
                votes[:, b] += np.tanh(-margin) + (margin <= 0)
                least[:, a], least[:, b] = np.minimum(least[:, a], margin), np.minimum(least[:, b], -margin)
            pick = votes.argmax(1)
            langs[rows] = [own[p] for p in pick]
            sure[rows] = np.minimum(sure[rows], least[np.arange(len(rows)), pick])
        return langs.tolist(), 1 / (1 + np.exp(-3 * np.minimum(sure, 10)))


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter, of any script; null for null."""
    return text.rlike(r"\p{L}")


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([features(t.as_py()).astype(np.float16).tobytes() for t in batch.column(1)], pa.binary())],
            ["lang", "vector"])


def train_language_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                         sample: int = 6000, families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Fit the machines on about ``sample`` labelled texts at most, alike many of each language.

    The draw follows a hash of the text, so repeated runs take the same ones, and
    copies with the same label count once.  Rows without a label or letters are left out.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")
                        ).where("lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in known.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    each = sample / len(counts)
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, each / n)])
    drawn = known.where(unit_interval(F.col("hash")) <= shares[F.col("lang")]).select("lang", "text").distinct()
    rows = drawn.mapInArrow(_vectors, "lang string, vector binary").toArrow()
    if not len(rows):
        return LanguageModel()
    langs = rows["lang"].to_pylist()
    x = np.empty((len(rows), FEATURES), np.float32)
    for k, vector in enumerate(rows["vector"]):
        x[k] = np.frombuffer(vector.as_buffer(), np.float16)
    del rows
    return LanguageModel.train(x, langs, families)


def _label(model, inside: list[str], rows: int = 256):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                given = (pc.struct_field(part.column("row"), inside) if inside else part.column("text")).to_pylist()
                has = [k for k, t in enumerate(given) if t and any(map(str.isalpha, t))]
                langs, scores = [UNDETERMINED] * len(given), np.zeros(len(given))
                if has:
                    found, sure = model.value.predict(np.stack([features(given[k]) for k in has]))
                    scores[has] = sure
                    for k, lang in zip(has, found, strict=True):
                        langs[k] = lang
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 ["row", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of every document with ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter get ``und`` and score 0.  Only the text
    is looked at, all of it.  A kept column named like a result is replaced.
    ``text_col`` may be a field of a kept column; a kept text is sent only once.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    inside = text_col.split(".") if text_col.split(".")[0] in keep else []
    text = [] if inside else [F.col(text_col).alias("text")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), *text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(_label(shared, inside), schema).select("row.*", "lang_pred", "score")
