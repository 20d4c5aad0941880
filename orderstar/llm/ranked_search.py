"""Exact ranked search: the best documents of a whole corpus for each query item.

Documents are scored by term frequency, document length and how rare a term is,
in whole numbers, so equal documents tie exactly.  Only terms that some item
asks for can change a score, which leaves many documents alike:

1. Every document is cut down to a bag: its length and the frequencies of the
   items' terms.  Corpus statistics come from all bags.
2. Documents with the same bag and length norm form a class.  Classes are found
   by a hash and verified by comparing the bags themselves.
3. Each class is scored once.  A class stands for its members in ascending id,
   of which no more than the asked number of results can ever be returned.

Items are taken in blocks with a bounded number of terms, so what is sent to the
workers never grows beyond that bound; every block searches all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.storage import written
from orderstar.session import new_run_dir

BLOCK_TERMS = 500_000
CELLS = 4_000_000
NO_ID = -(1 << 63)
# ASCII letters and digits and everything beyond ASCII belong to terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z in lower case (none for null)."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class ItemBlock:
    """Some query items and the terms they ask for, numbered from 0."""

    ids: list[int | None] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    numbers: dict[bytes, int] = field(default_factory=dict)
    size: int = 0

    def add(self, item: int | None, terms: set[bytes]) -> None:
        self.ids.append(item)
        self.terms.append(np.array([self.numbers.setdefault(t, len(self.numbers)) for t in sorted(terms)], np.int64))
        self.size += len(terms)


def item_blocks(items: DataFrame, id_col: str, text_col: str, most_terms: int) -> Iterator[ItemBlock]:
    """Blocks of items in id order; rows that share an id are one item with the terms of all."""
    block, item, terms = ItemBlock(), None, set()
    rows = items.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).cast("binary").alias("text")).orderBy("item")
    for row in rows.toLocalIterator():
        if terms and row.item != item:
            block.add(item, terms)
            terms = set()
            if block.size >= most_terms:
                yield block
                block = ItemBlock()
        item = row.item
        terms |= set(terms_of(row.text and bytes(row.text)))
    if terms:
        block.add(item, terms)
    if block.ids:
        yield block


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc``, number of terms ``n`` and ``bag`` (known terms, then their counts) of documents with a term."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, sizes, bags = [], [], []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                terms = terms_of(text.as_py())
                if terms:
                    known = np.fromiter((numbers.get(t, -1) for t in terms), np.int64, len(terms))
                    docs.append(doc)
                    sizes.append(len(terms))
                    bags.append(np.concatenate(np.unique(known[known >= 0], return_counts=True)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                                             ["doc", "n", "bag"])

    return docs.mapInArrow(cut, "doc long, n long, bag binary")


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the bag, term and count of every entry."""
    halves = [np.frombuffer(b.as_py(), "<u4").astype(np.int64).reshape(2, -1) for b in bags]
    if not halves:
        return (np.empty(0, np.int64),) * 3
    terms, counts = np.concatenate(halves, axis=1)
    return np.repeat(np.arange(len(halves)), [h.shape[1] for h in halves]), terms, counts


def _holding(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch["bag"])[1], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    out = np.zeros(n_terms, np.int64)
    for term, docs in bags.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        out[term] = docs
    return out


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best: highest score first, equal scores by ascending id."""
    return np.lexsort((ids, -scores))[:k]


def _best(classes: DataFrame, block: ItemBlock, weights: np.ndarray, k: int) -> DataFrame:
    """The k best members that each task's classes offer to each item."""
    item_terms, ids, width = block.terms, block.ids, max(1, CELLS // len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]
        for whole in batches:
            for start in range(0, len(whole), width):
                part = whole.slice(start, width)
                members = [np.array(m.as_py()) for m in part["members"]]
                lowest, norms = np.array([m[0] for m in members]), part["m"].to_numpy()
                place, terms, counts = _unpacked(part["bag"])
                worth = np.zeros((len(weights), len(part)), np.int64)
                worth[terms, place] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[place]))
                for i, own in enumerate(item_terms):
                    scores, (had, docs) = worth[own].sum(axis=0), best[i]
                    least = max(1, had[-1] if len(had) == k else 1, np.partition(scores, -k)[-k] if len(scores) > k else 1)
                    good = np.flatnonzero(scores >= least)
                    # A result's class has fewer than k classes before it, each with an earlier member.
                    good = good[_first(scores[good], lowest[good], k)]
                    if len(good):
                        had = np.concatenate([had, np.repeat(scores[good], [len(members[g]) for g in good])])
                        docs = np.concatenate([docs, *[members[g] for g in good]])
                        keep = _first(had, docs, k)
                        best[i] = had[keep], docs[keep]
        found = [len(had) for had, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, n in zip(ids, found, strict=True) for _ in range(n)], pa.int64()),
             pa.array(np.concatenate([docs for _, docs in best])), pa.array(np.concatenate([had for had, _ in best]))],
            ["item_id", "doc_id", "score"])

    return classes.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of every item.

    Every row of ``docs`` is a document, so a repeated row takes a rank of its own.
    Null texts and texts without a term count nowhere.  Null ids rank before all
    others among equal scores.  Item rows that share an id are one item; items
    without a term, or whose terms no document has, return nothing.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "search")
    own = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("doc"),
                      F.col(f"`{text_col}`").cast("binary").alias("text"))
    found = []
    for step, block in enumerate(item_blocks(items, f"`{item_col}`", f"`{item_text}`", block_terms)):
        bags = written(_bags(own, block.numbers), folder, f"bags-{step}")
        n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1)))
                            for d in _holding(bags, len(block.numbers)).tolist()], np.int64)
        # As a decimal, because the product outgrows 64 bits in very large corpora.
        norm = F.expr(f"10 + cast(n as decimal(19,0)) * cast('{90 * n_docs}' as decimal(19,0)) div {n_terms}")
        alike = ["hash", "bag", "m"]
        members = (bags.where(F.length("bag") > 0).select("doc", "bag", norm.alias("m")).withColumn("hash", F.xxhash64("bag", "m"))
                   .withColumn("place", F.row_number().over(Window.partitionBy(alike).orderBy("doc"))).where(F.col("place") <= k))
        classes = members.groupBy(alike).agg(F.array_sort(F.collect_list("doc")).alias("members")).select("bag", "m", "members")
        found.append(_best(classes, block, weights, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
