"""Log-probability of texts under a word-pair model of a whole corpus.

The model holds how often every word and every pair of neighbouring words occurs,
as a log-frequency Bloom filter: a count is rounded down to a level of a geometric
scale, and the item is entered once for each level up to its own.  Asking for one
level after another until an entry is missing gives the count back, never too low
and rarely too high, at about a byte an entry.

* Words and pairs are dealt by hash to parts; each part counts its own and builds
  its slice of the filter, so no task or machine sees all of them.
* Slices are files in the shared folder, from which the workers read them up to a
  bound; the driver knows only their sizes.  A corpus whose filter is larger is
  scored in several rounds, each with the next slices; levels found so far stay
  with the documents, and the scores are the same.
* A pair's probability is drawn towards that of its second word, the more so the
  rarer the first word is.

Beside it stands an exact base score from single words with one added to every
count.  Words that make up at least one in ``HEAD`` tokens, of which there cannot
be more than ``HEAD``, are looked up in the workers; all others are joined.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import open_store, publish, written
from orderstar.llm.texts import from_bytes, mix, ngram_hashes, to_bytes, word_hashes
from orderstar.session import new_run_dir

HEAD = 4_000_000
PART_KEYS = 2_000_000
RUN_TOKENS = 300_000
KEY_BITS = 40
BITS_AN_ENTRY, PROBES = 8, 4
# White space never occurs in a word, so these marks stand for no word.
START, END = b" ", b"\n"
# The lowest count of each level and the count a level stands for.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.float64))
COUNTS = np.r_[0, (LEVELS[:-1] + LEVELS[1:] - 1) / 2]
PRIOR_WEIGHT = 100.0


def _runs(batches: Iterator[pa.RecordBatch], most: int = RUN_TOKENS) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time with the hashes of their tokens and where each row's tokens start."""
    for batch in batches:
        first, found, total = 0, [], 0
        for k, text in enumerate(batch["text"]):
            found.append(word_hashes([START, *(text.as_py() or b"").lower().split(), END]))
            total += len(found[-1])
            if total >= most or k == len(batch) - 1:
                sizes = np.array([len(f) for f in found])
                yield batch.slice(first, k + 1 - first), np.concatenate(found), np.cumsum(sizes) - sizes
                first, found, total = k + 1, [], 0


def _is_token(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.ones(len(tokens), bool)
    out[starts] = False
    return out


def _keys(tokens: np.ndarray) -> np.ndarray:
    """Filter keys of every word and of every pair that ends at it (the first pair is not one)."""
    return np.stack([ngram_hashes(tokens, 1), np.r_[np.uint64(0), ngram_hashes(tokens, 2)]])


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(KEY_BITS)) % np.uint64(parts)).astype(np.int64)


def _places(keys: np.ndarray, level: int | np.ndarray, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """The bits that an entry of a slice with ``bits`` bits sets."""
    own = mix((keys & np.uint64((1 << KEY_BITS) - 1)) + (np.asarray(level, np.uint64) << np.uint64(KEY_BITS)))
    step = (own >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((own & np.uint64(0xFFFFFFFF)) + np.uint64(k) * step) % bits


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and number ``n`` of all words and text ends."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, starts in _runs(batches, 4 * RUN_TOKENS):
            words, n = np.unique(tokens[_is_token(tokens, starts)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def write_slices(docs: DataFrame, parts: int, folder: str) -> DataFrame:
    """Write every slice of the filter to a file of its own in the shared ``folder``; ``part`` and ``size`` in bytes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, starts in _runs(batches):
            words, pairs = _keys(tokens)
            keys, n = np.unique(np.concatenate([words, pairs[_is_token(tokens, starts)]]), return_counts=True)
            part = _part(keys, parts)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            groups = np.split(order, cuts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part[g[0]] for g in groups], pa.int32()), pa.array([to_bytes(keys[g], KEY_BITS // 8) for g in groups], pa.binary()),
                 pa.array([n[g].astype("<u4").tobytes() for g in groups], pa.binary())], ["part", "keys", "counts"])

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        keys = np.concatenate([from_bytes(k.as_py(), KEY_BITS // 8) for k in rows["keys"]])
        n = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in rows["counts"]])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        levels = np.searchsorted(LEVELS, np.add.reduceat(n[order].astype(np.int64), first), side="right")
        keys, size = keys[first], int(levels.sum()) * BITS_AN_ENTRY // 8 + 1
        held = np.zeros(size * 8, bool)
        for level in range(1, levels.max() + 1):
            for place in _places(keys[levels >= level], level, np.uint64(size * 8)):
                held[place] = True
        (store, root), part = open_store(folder), key[0].as_py()
        draft = posixpath.join(root, "drafts", f"{part}.{TaskContext.get().taskAttemptId()}")
        store.create_dir(posixpath.dirname(draft), recursive=True)
        with store.open_output_stream(draft) as out:
            out.write(np.packbits(held, bitorder="little"))
        publish(store, draft, posixpath.join(root, "slices", str(part)))
        return pa.table({"part": pa.array([part], pa.int32()), "size": pa.array([size], pa.int64())})

    return docs.mapInArrow(deal, "part int, keys binary, counts binary").groupBy("part").applyInArrow(build, "part int, size long")


@lru_cache(maxsize=1)
def _slice_bits(folder: str, first: int, sizes: tuple[int, ...]) -> np.ndarray:
    """Neighbouring slices one after the other, which later tasks of this process find read."""
    (store, root), bits, start = open_store(folder), np.empty(sum(sizes), np.uint8), 0
    for part, size in enumerate(sizes, first):
        if size:
            with store.open_input_file(posixpath.join(root, "slices", str(part))) as file:
                bits[start:start + size] = np.frombuffer(file.read_buffer(size), np.uint8)
            start += size
    return bits


@dataclass
class CountFilter:
    """Neighbouring slices of the filter, read where they are asked; keys of other parts have level 0."""

    parts: int
    first: int
    sizes: np.ndarray
    folder: str

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count, found by asking for one level after another."""
        bits = _slice_bits(self.folder, self.first, tuple(self.sizes.tolist()))
        own, back = np.unique(keys, return_inverse=True)
        part = _part(own, self.parts) - self.first
        here = (part >= 0) & (part < len(self.sizes))
        left = np.flatnonzero(here)[self.sizes[part[here]] > 0]
        starts, found = np.cumsum(self.sizes) - self.sizes, np.zeros(len(own), np.uint8)
        for level in range(1, len(LEVELS)):
            at = part[left]
            held = np.ones(len(left), bool)
            for place in _places(own[left], level, self.sizes[at].astype(np.uint64) * np.uint64(8)):
                place = place.astype(np.int64)
                held &= (bits[starts[at] + (place >> 3)] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            left = left[held]
            if not len(left):
                break
            found[left] = level
        return found[back.reshape(keys.shape)]


@dataclass
class PairModel:
    """What a corpus taught: exact word counts, the filter's slices and the totals."""

    words: DataFrame
    slices: DataFrame
    folder: str
    parts: int
    n_tokens: int
    n_words: int

    def filters(self, most_bytes: int) -> Iterator[CountFilter]:
        """The filter in portions of at most ``most_bytes`` (or one slice)."""
        sizes = np.zeros(self.parts, np.int64)
        for part, size in self.slices.collect():
            sizes[part] = size
        first = 0
        while first < self.parts:
            last = max(first + 1, first + int(np.searchsorted(np.cumsum(sizes[first:]), most_bytes, side="right")))
            yield CountFilter(self.parts, first, sizes[first:last], self.folder)
            first = last


def _own(docs: DataFrame, text_col: str, *others: Column) -> DataFrame:
    return docs.select(*others, F.col(f"`{text_col}`").cast("binary").alias("text"))


def train_pair_model(docs: DataFrame, text_col: str = "text", part_keys: int = PART_KEYS) -> PairModel:
    """Count the words and word pairs of all ``docs``; null texts are empty ones."""
    folder, docs = new_run_dir(docs.sparkSession, "likelihood"), _own(docs, text_col)
    words = written(word_counts(docs), folder, "words")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = 1 + 2 * n_tokens // part_keys
    return PairModel(words, written(write_slices(docs, parts, folder), folder, "sizes"), folder, parts, n_tokens, n_words)


def _with_levels(own: CountFilter, tokens: np.ndarray, starts: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
    """Levels of words and pairs, those of earlier rounds included."""
    levels = own.levels(_keys(tokens))
    levels[1, starts] = 0
    if "levels" in rows.schema.names:
        levels = np.maximum(levels, np.concatenate([np.frombuffer(x.as_py(), np.uint8).reshape(2, -1) for x in rows["levels"]], axis=1))
    return levels


def _find_levels(own: CountFilter) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, starts in _runs(batches):
            each = np.split(_with_levels(own, tokens, starts, rows), starts[1:], axis=1)
            yield pa.RecordBatch.from_arrays([rows["kept"], rows["row"], rows["text"], pa.array([x.tobytes() for x in each], pa.binary())],
                                             ["kept", "row", "text", "levels"])
    return find


def _score(own: CountFilter, head: tuple[np.ndarray, np.ndarray], total: int, prior_weight: float) -> Callable:
    head_words, head_counts = head

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, starts in _runs(batches):
            real = _is_token(tokens, starts)
            doc, ends = np.repeat(np.arange(len(rows)), np.diff(np.r_[starts, len(tokens)]))[real], np.flatnonzero(real)
            words, pairs = COUNTS[_with_levels(own, tokens, starts, rows)]
            before, prior = words[ends - 1], (words[ends] + 1) / total
            chance = np.log10((np.minimum(pairs[ends], before) + prior_weight * prior) / (before + prior_weight))

            own_words = tokens[real].view(np.int64)
            place = np.searchsorted(head_words, own_words)
            common = np.r_[head_words, 0][place] == own_words
            common[place == len(head_words)] = False
            rare = np.lexsort((own_words[~common], doc[~common]))
            rare_doc, rare_word = doc[~common][rare], own_words[~common][rare]
            fresh = np.flatnonzero(np.r_[True, (rare_doc[1:] != rare_doc[:-1]) | (rare_word[1:] != rare_word[:-1])][:len(rare)])
            entries = pa.StructArray.from_arrays([pa.array(rare_word[fresh]), pa.array(np.diff(np.r_[fresh, len(rare)]))], ["word", "times"])
            bounds = np.searchsorted(rare_doc[fresh], np.arange(len(rows) + 1)).astype(np.int32)

            def summed(values: np.ndarray, of: np.ndarray = doc, n: int = len(rows)) -> np.ndarray:
                return np.bincount(of, values, n).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [rows["kept"], rows["row"], pa.array(np.bincount(doc, minlength=len(rows))), pa.array(summed(chance)),
                 pa.array(np.bincount(doc[common], minlength=len(rows))), pa.array(summed(np.log10(head_counts[place[common]] + 1.0), doc[common])),
                 pa.ListArray.from_arrays(bounds, entries)],
                ["kept", "row", "n_tokens", "score", "head_known", "head_sum", "rare"])
    return score


def text_likelihood(docs: DataFrame, model: PairModel, keep: Column, text_col: str = "text", most_bytes: int = 256 << 20,
                    head: int = HEAD, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Log-probabilities (base 10) of every row's text, with the column ``keep`` of the input as ``kept``.

    ``n_tokens`` counts words and the end of the text, ``n_known`` those that the
    model has seen, ``base_score`` is the exact single-word score and ``score`` the
    pair model's.  Null and empty texts consist of their end.  Repeated rows are
    scored each; with a model of no texts at all every score is 0.
    """
    folder, own = new_run_dir(docs.sparkSession, "likelihood"), _own(docs, text_col, keep.alias("kept"), F.monotonically_increasing_id().alias("row"))
    kept, total = f"kept {own.schema['kept'].dataType.simpleString()}, row long", model.n_tokens + model.n_words + 1
    common = model.words.where(F.col("n") * head >= model.n_tokens).toArrow().sort_by("word")
    tables = common["word"].to_numpy(), common["n"].to_numpy()
    waiting = None
    for step, part in enumerate(model.filters(most_bytes)):
        if waiting is not None:
            own = written(own.mapInArrow(_find_levels(waiting), f"{kept}, text binary, levels binary"), folder, f"levels-{step}")
        waiting = part
    schema = f"{kept}, n_tokens long, score double, head_known long, head_sum double, rare array<struct<word:long,times:long>>"
    scored = written(own.mapInArrow(_score(waiting, tables, total, prior_weight), schema), folder, "scored")
    # Words that the model has not seen add log10(0 + 1) = 0 to the base score and are missing from the join.
    rest = (scored.select("row", F.explode("rare").alias("own")).select("row", "own.*").join(model.words, "word")
            .groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("sum")))
    return scored.join(rest, "row", "left").select(
        "kept", "n_tokens", (F.col("head_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("head_sum") + F.coalesce("sum", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total)))).alias("base_score"), "score")
