"""Quality rules: fixed counts, and how far a text strays from ordinary language.

Each text has two histograms, of character classes and of common words.  Their
Jensen-Shannon distance to the average histograms of each language, measured
over the whole corpus, tells prose from tables, markup and word salad.  Texts
too short for a histogram are judged by the fixed counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm import texts

# Frequent function words of each language; other languages are compared by characters alone.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was with as be by are this from at or an not have had".split(),
    "de": "der die das und ist in den von zu mit sich des auf für im dem nicht ein eine als auch es an".split(),
    "fr": "le la les de des et en un une du est que dans qui pour au pas sur plus par avec il ne ce".split(),
    "es": "el la los de las y en un una del que es por con para se no su al lo como más pero o".split(),
}
_WORDS = sorted({w for own in COMMON_WORDS.values() for w in own})
_CLASSES = ("lower", "upper", "accented", "digit", "space", "stop", "mark")
SYMBOLS = b"#*$%&|<>"
# Histograms of n words stray by about this much over the square root of n.
NOISE = 0.6
_SPACES = b" \t\n\r\x0b\x0c"


def _class_table() -> np.ndarray:
    """Class of each byte; bytes that continue a character have none."""
    table = np.full(256, 6)
    for byte in range(256):
        char = chr(byte)
        if byte >= 0xC0:
            table[byte] = 2
        elif byte >= 0x80:
            table[byte] = len(_CLASSES)
        elif char.isalpha():
            table[byte] = 0 if char.islower() else 1
        elif char.isdigit():
            table[byte] = 3
        elif byte in _SPACES:
            table[byte] = 4
        elif char in ".,;:!?'\"()-":
            table[byte] = 5
    return table


_CLASS_OF = _class_table()
_KEYS = texts.word_hashes([w.encode() for w in _WORDS] + [w.capitalize().encode() for w in _WORDS])
_ORDER = np.argsort(_KEYS)
_SORTED, _PLACE = _KEYS[_ORDER], _ORDER % len(_WORDS)
WIDTH = len(_CLASSES) + len(_WORDS) + 1


def histograms(data: bytes, hashes: np.ndarray) -> np.ndarray:
    """Shares of the character classes, then of the common words and all other words; each part sums to 1."""
    chars = np.bincount(_CLASS_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(_CLASSES) + 1)[:-1]
    at = np.minimum(np.searchsorted(_SORTED, hashes), len(_SORTED) - 1)
    words = np.bincount(np.where(_SORTED[at] == hashes, _PLACE[at], len(_WORDS)), minlength=len(_WORDS) + 1)
    return np.r_[chars / max(chars.sum(), 1), words / max(len(hashes), 1)]


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of distributions along the last axis."""
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0).sum(-1)
    return np.sqrt(np.maximum((part(p) + part(q)) / 2, 0))


def repeated_window_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words in windows of ``window`` words that occur twice or more in the text."""
    keys = texts.ngram_hashes(hashes, window)
    if not len(keys):
        return 0
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    starts = order[np.r_[same, False] | np.r_[False, same]]
    cover = np.zeros(len(hashes), bool)
    for k in range(window):
        cover[starts + k] = True
    return int(cover.sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in data.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _sum_by_language(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = texts.words_of(text.as_py())
                if len(words) >= least_words:
                    shares = histograms(text.as_py().encode("utf-8", "surrogatepass"), texts.word_hashes(words))
                    sums[lang] = sums.get(lang, 0) + np.r_[1.0, shares]
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(total), pa.string()),
                                              "slot": pa.array(range(len(total)), pa.int32()), "total": total})
    return run


def language_references(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_words: int = 50) -> np.ndarray:
    """The average histograms of each labelled language over all documents, one language a row.

    Tasks send one small row per language and slot, so the result is bounded by
    the number of languages.
    """
    sums = (docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
            .mapInArrow(_sum_by_language(least_words), "lang string, slot int, total double")
            .groupBy("lang", "slot").agg(F.sum("total").alias("total")).collect())
    rows: dict[str, np.ndarray] = {}
    for lang, slot, total in sums:
        rows.setdefault(lang, np.zeros(WIDTH + 1))[slot] = total
    return np.array([rows[k][1:] / rows[k][0] for k in sorted(rows)]).reshape(-1, WIDTH)


def _judge(references, least_words: int, most_repeated: int, furthest: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = references.value
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.column(1).to_pylist():
                data = (text or "").encode("utf-8", "surrogatepass")
                words = data.split()
                hashes = texts.word_hashes(words)
                in_words = len(text or "") - (len(data) - len(data.translate(None, _SPACES)))
                repeats = repeated_window_words(hashes)
                failed = len(words) < least_words or 100 * repeats > most_repeated * len(words)
                strays = None
                if len(words) >= least_words and len(known):
                    own, cut = histograms(data, hashes), len(_CLASSES)
                    strays = float(((distance(own[:cut], known[:, :cut]) + distance(own[cut:], known[:, cut:])) / 2).min())
                rows.append((len(words), in_words, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data), repeats,
                             failed, not failed and (strays is None or strays <= furthest + NOISE / len(words) ** 0.5), strays))
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "divergence"])
    return run


def judge_quality(docs: DataFrame, references: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = 50, most_repeated: int = 50, furthest: float = 0.2) -> DataFrame:
    """Counts and verdict of every document; ``kept`` is the verdict.

    A document fails outright with under ``least_words`` words, or when more than
    ``most_repeated`` percent of them lie in repeated three-word windows.  Others
    are kept if their ``divergence`` from the nearest language is at most
    ``furthest``, plus what chance adds in a short text.  Null and empty texts fail.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        _judge(shared, least_words, most_repeated, furthest),
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, divergence double").withColumnRenamed("id", id_col)
