"""Exact removal of repeated word windows across a corpus.

A window is a fixed number of consecutive words of one document.  Every word
covered by a window whose words also start earlier in the corpus goes.

1. Each document is cut into non-overlapping anchor blocks, half a window long,
   and every rolling stretch of that length probes them.  Any repeated window
   holds one whole block of its earlier place, so no repeat escapes.
2. Around the places that hit, whole windows are compared by content, and each
   but the earliest is marked.  Marked windows that overlap add up to maximal
   repeats.

Stretches travel as packed arrays of a few bytes each, and a chunk of documents
sends one entry for content that it holds several times, so a passage in a third
of all documents costs one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm import texts

CHUNK_WORDS = 1_000_000
PROBE_BYTES, PLACE_BYTES = 6, 2
PROBE, HIT = 0, 1
SEVERAL_ROWS = 0
PROBES = f"{texts.PACKED}, kind int"
KEY_BYTES = 7
CONTEST = "part int, ids binary, owners binary, counts binary, keys binary, starts binary"


def _place_shift(n_words: int) -> int:
    """Places are kept to 15 bits: in steps of 8 words, or more in texts of over a quarter of a million."""
    return max(3, n_words.bit_length() - 15)


def _distinct(owner: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((places, owner))
    owner, places = owner[order], places[order]
    fresh = np.r_[True, (owner[1:] != owner[:-1]) | (places[1:] != places[:-1])] if len(owner) else order.astype(bool)
    return owner[fresh], places[fresh]


def _hits(owner: np.ndarray, places: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    owner, places = _distinct(owner, places)
    for batch in texts.pack(owner.view(np.uint64) % np.uint64(parts), owner, places, PLACE_BYTES):
        yield batch.append_column("kind", pa.array([HIT] * len(batch), pa.int32()))


def _pack_probes(window: int, parts: int):
    """Every rolling stretch by part of its content, with its place and whether it is a block."""
    block = window // 2

    def flush(held: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        stretches = [texts.ngram_hashes(h, block) for _, h in held]
        owner = np.repeat(np.array([r for r, _ in held], np.int64), [len(s) for s in stretches])
        keys = np.concatenate(stretches)
        is_block = np.concatenate([np.arange(len(s)) % block == 0 for s in stretches])
        places = np.concatenate([np.arange(len(s)) >> _place_shift(len(h)) for s, (_, h) in zip(stretches, held, strict=True)])
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        sizes = np.diff(np.r_[starts, len(ranked)])
        again = np.empty(len(keys), bool)
        again[order] = np.repeat(sizes > 1, sizes)
        yield from _hits(owner[again], places[again].astype(np.uint64), parts)
        several = sizes > 1
        keys = np.r_[ranked[starts[several]], keys[~again]]
        flag = np.r_[np.logical_or.reduceat(is_block[order], starts)[several], is_block[~again]]
        places = np.r_[np.zeros(several.sum(), np.int64), places[~again]]
        owner = np.r_[np.full(several.sum(), SEVERAL_ROWS), owner[~again]]
        items = (keys >> np.uint64(32) << np.uint64(16)) | flag.astype(np.uint64) << np.uint64(15) | places.astype(np.uint64)
        for batch in texts.pack(keys % np.uint64(parts), owner, items, PROBE_BYTES):
            yield batch.append_column("kind", pa.array([PROBE] * len(batch), pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                hashes = texts.word_hashes(texts.words_of(text.as_py()))
                if len(hashes) >= window:
                    held.append((row, hashes))
                    words += len(hashes)
                if words >= CHUNK_WORDS:
                    yield from flush(held)
                    held, words = [], 0
        if held:
            yield from flush(held)
    return run


def _meet(parts: int):
    """Places whose stretch equals a block elsewhere, and those of the block."""
    def run(table: pa.Table) -> pa.Table:
        kind = np.array(table["kind"])
        rows = [table.filter(pa.array(kind == HIT))]
        owner, items = texts.unpack(table.filter(pa.array(kind == PROBE)), PROBE_BYTES)
        if len(owner):
            order = np.argsort(items, kind="stable")
            owner, items = owner[order], items[order]
            keys = items >> np.uint64(16)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            blocks = np.logical_or.reduceat((items >> np.uint64(15) & np.uint64(1)).astype(bool), starts)
            keep = np.repeat((sizes > 1) & blocks, sizes) & (owner != SEVERAL_ROWS)
            rows += [pa.Table.from_batches([x]) for x in _hits(owner[keep], items[keep] & np.uint64(0x7FFF), parts)]
        return pa.concat_tables(rows)
    return run


def _gather(width: int):
    """One row per owner with its distinct places."""
    def run(table: pa.Table) -> pa.Table:
        owner, places = _distinct(*texts.unpack(table, width))
        rows = [(key, texts.to_bytes(places[a:b], width)) for key, a, b in texts.groups(owner)]
        return pa.table({"row": pa.array([r[0] for r in rows], pa.int64()), "places": pa.array([r[1] for r in rows], pa.binary())})
    return run


def _pack_windows(window: int, parts: int):
    """Windows near a hit.  Of equal windows in a chunk only the earliest is still in question."""
    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        sizes = [len(k) for *_, k in held]
        row, ids = (np.repeat(np.array([h[k] for h in held], np.int64), sizes) for k in (0, 1))
        starts, keys = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
        width = (int(starts.max()).bit_length() + 7) // 8 or 1
        order = np.lexsort((starts, ids, keys))
        row, ids, starts, keys = row[order], ids[order], starts[order], keys[order]
        part = (keys % np.uint64(parts)).astype(np.int64)
        later = _later(keys, ids, starts)
        # A window that has lost already goes under the part of its row, with no content to compare.
        part[later] = row[later].view(np.uint64) % np.uint64(parts)
        for lost in (True, False):
            at = np.flatnonzero(later == lost)
            at = at[np.lexsort((starts[at], row[at], part[at]))]
            for _, a, b in texts.groups(part[at]):
                own = at[a:b]
                first = np.r_[0, np.flatnonzero(row[own][1:] != row[own][:-1]) + 1]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([int(part[own[0]])], pa.int32()), "ids": [ids[own][first].tobytes()],
                    "owners": [row[own][first].tobytes()],
                    "counts": [np.diff(np.r_[first, len(own)]).astype("<u4").tobytes()],
                    "keys": [b"" if lost else texts.to_bytes(keys[own] >> np.uint64(64 - 8 * KEY_BYTES), KEY_BYTES)],
                    "starts": [texts.to_bytes(starts[own].astype(np.uint64), width)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            for row, doc, text, places in zip(*(batch.column(c) for c in ("row", "id", "text", "places")), strict=True):
                hashes = texts.word_hashes(texts.words_of(text.as_py()))
                shift, near = _place_shift(len(hashes)), np.zeros(len(hashes) + 1, np.int64)
                low = texts.from_bytes(places.as_py(), PLACE_BYTES).astype(np.int64) << shift
                np.add.at(near, np.maximum(low - window // 2, 0), 1)
                np.add.at(near, np.minimum(low + (1 << shift), len(hashes)), -1)
                keys = texts.ngram_hashes(hashes, window)
                starts = np.flatnonzero(np.cumsum(near)[:len(keys)] > 0)
                if len(starts):
                    held.append((row.as_py(), doc.as_py(), starts, keys[starts]))
                    words += len(starts)
                if words >= CHUNK_WORDS:
                    yield from flush(held)
                    held, words = [], 0
        if held:
            yield from flush(held)
    return run


def _later(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of windows sorted by content, id and start, those that equal an earlier one."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    best = np.repeat(first, np.diff(np.r_[first, len(keys)]))
    return (ids != ids[best]) | (starts != starts[best])


def _starts(table: pa.Table) -> list[np.ndarray]:
    """Starts of each row; they are as wide as the chunk they come from needed."""
    sizes = [int(np.frombuffer(c.as_py(), "<u4").sum()) for c in table["counts"]]
    return [texts.from_bytes(s.as_py(), len(s.as_py()) // n) for s, n in zip(table["starts"], sizes, strict=True)]


def _lose(parts: int):
    """Windows of one part of the content that start earlier elsewhere, by row."""
    def run(table: pa.Table) -> pa.Table:
        lost = [len(k.as_py()) == 0 for k in table["keys"]]
        done = table.filter(pa.array(lost, pa.bool_()))
        rows = [pa.table({"part": done["part"], "owners": done["owners"], "counts": done["counts"],
                          "items": pa.array([texts.to_bytes(s, 4) for s in _starts(done)], pa.binary())})]
        open_ = table.filter(pa.array([not x for x in lost], pa.bool_()))
        if len(open_):
            counts, row, ids = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in open_[name]])
                                for name, kind in (("counts", "<u4"), ("owners", "<i8"), ("ids", "<i8")))
            row, ids = np.repeat(row, counts), np.repeat(ids, counts)
            keys = np.concatenate([texts.from_bytes(x.as_py(), KEY_BYTES) for x in open_["keys"]])
            starts = np.concatenate(_starts(open_))
            order = np.lexsort((starts, ids, keys))
            later = order[_later(keys[order], ids[order], starts[order])]
            later = later[np.argsort(row[later], kind="stable")]
            own = row[later]
            rows += [pa.Table.from_batches([x]) for x in
                     texts.pack(own.view(np.uint64) % np.uint64(parts), own, starts[later].astype(np.uint64), 4)]
        return pa.concat_tables(rows)
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places").to_pylist(), strict=True):
                words = texts.words_of(text.as_py())
                totals.append(len(words))
                if places:
                    cover = np.zeros(len(words) + 1, np.int64)
                    starts = texts.from_bytes(places, 4).astype(np.int64)
                    cover[starts] += 1
                    cover[starts + window] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc", "n_words", "n_removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_removed`` and the ``kept`` words joined by spaces.

    A word goes if a window of ``window`` words (an even number) covers it whose
    words also start earlier: in a document with a smaller id, or earlier in the
    same one.  Windows are judged on the input.  Null texts have no words.  A
    null id comes after all others.  Rows that share an id count as one document,
    so equal rows are kept or cut alike.  Other columns are not read.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
                       F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    probes = docs.select("row", "text").mapInArrow(_pack_probes(window, parts), PROBES)
    hits = (probes.groupBy("part").applyInArrow(_meet(parts), PROBES)
            .groupBy("part").applyInArrow(_gather(PLACE_BYTES), "row long, places binary"))
    near = docs.join(hits, "row").mapInArrow(_pack_windows(window, parts), CONTEST)
    lost = (near.groupBy("part").applyInArrow(_lose(parts), texts.PACKED)
            .groupBy("part").applyInArrow(_gather(4), "row long, places binary"))
    kind = docs.schema["doc"].dataType.simpleString()
    return (docs.join(lost, "row", "left").mapInArrow(_cut(window), f"doc {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("doc", id_col))
