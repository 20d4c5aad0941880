"""Near-duplicate join on word n-gram sets with token-combination prefixes.

Two documents link when the Jaccard similarity of their sets of word n-grams
("tokens" here) reaches a threshold.  The join is exact:

1. Documents with equal sets are one set from the start, so copies cost nothing.
2. Tokens that only one set holds cannot be shared.  They are found by a packed
   shuffle of all tokens; a set that shares too few of its tokens is done.
3. The rest are indexed by a prefix of their tokens, rarest first.  A rare token
   is a key by itself.  Frequent tokens fall into classes, and pairs of one class
   are keys; the prefix is longer by the tokens this costs, so that any two
   similar sets still share a key.
4. Under a few keys per set, all sets are compared with one central set, which
   joins most of each group with one comparison a set.  Only sets that are not yet
   known to be in one component are paired then, and only if their sizes and
   parity sketches leave room for the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm import texts
from orderstar.llm.components import connected_components
from orderstar.llm.storage import written
from orderstar.session import new_run_dir

TOKEN_BYTES = 6
CHUNK_TOKENS = 500_000
PART_TOKENS = 1_000_000
MOST_FREQUENT_TOKENS = 1 << 20
STAR_PASSES = 5
SKETCH_LONGS = 8
SEVERAL_SETS = 0

UNSETTLED, SHARED, SIZES = 0, 1, 2


def token_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes = texts.word_hashes([w.lower() for w in texts.words_of(text)])
    return np.unique(texts.ngram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def set_id(tokens: np.ndarray) -> int:
    """One signed 64-bit id for a set of tokens."""
    return int(texts.mix(np.array([texts.mix(tokens).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _describe(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column(1):
                # One text and its set at a time, because a batch of them is large.
                tokens = token_set(text.as_py(), n)
                sizes.append(len(tokens))
                ids.append(set_id(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                             ["id", "n_shingles", "set_id"])
    return run


def _pack_sets(n: int, parts: int):
    """Tokens by part of the token; a token that several sets of a chunk hold is settled at once."""
    def flush(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
        tokens = np.concatenate(list(sets.values())) >> np.uint64(8 * (8 - TOKEN_BYTES))
        order = np.argsort(tokens, kind="stable")
        ranked = tokens[order]
        first = np.r_[True, ranked[1:] != ranked[:-1]]
        alone = np.empty(len(tokens), bool)
        alone[order] = first & np.r_[first[1:], True]
        several = ranked[first & ~np.r_[first[1:], True]]
        kinds = [(UNSETTLED, np.r_[several, tokens[alone]],
                  np.r_[np.full(len(several), SEVERAL_SETS), owner[alone]], True),
                 (SHARED, tokens[~alone], owner[~alone], False),
                 (SIZES, np.array([len(s) for s in sets.values()], np.uint64), np.array(list(sets), np.int64), False)]
        for kind, items, own, by_token in kinds:
            part = (items if by_token else own.view(np.uint64)) % np.uint64(parts)
            for batch in texts.pack(part, own, items, TOKEN_BYTES):
                yield batch.append_column("kind", pa.array([kind] * len(batch), pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            for text in batch.column(0):
                tokens = token_set(text.as_py(), n)
                if len(tokens) and (key := set_id(tokens)) not in sets:
                    sets[key] = tokens
                    held += len(tokens)
                if held >= CHUNK_TOKENS:
                    yield from flush(sets)
                    sets, held = {}, 0
        if sets:
            yield from flush(sets)
    return run


def _settle(parts: int):
    """Of one part of the tokens, keep those that different sets hold."""
    def run(table: pa.Table) -> pa.Table:
        kind = np.array(table["kind"])
        rows = [table.filter(pa.array(kind != UNSETTLED))]
        owner, tokens = texts.unpack(table.filter(pa.array(kind == UNSETTLED)), TOKEN_BYTES)
        if len(owner):
            order = np.argsort(tokens, kind="stable")
            ranked, own = tokens[order], owner[order]
            starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
            shared = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
            keep = np.repeat(shared, np.diff(np.r_[starts, len(own)])) & (own != SEVERAL_SETS)
            own, ranked = own[keep], ranked[keep]
            order = np.argsort(own, kind="stable")
            for batch in texts.pack(own[order].view(np.uint64) % np.uint64(parts), own[order], ranked[order], TOKEN_BYTES):
                rows.append(pa.Table.from_batches([batch.append_column("kind", pa.array([SHARED] * len(batch), pa.int32()))]))
        return pa.concat_tables(rows)
    return run


def _gather(percent: int):
    """The sets of one part that share enough of their tokens to have a partner."""
    def run(table: pa.Table) -> pa.Table:
        kind = np.array(table["kind"])
        sizes = dict(zip(*(x.tolist() for x in texts.unpack(table.filter(pa.array(kind == SIZES)), TOKEN_BYTES)), strict=True))
        owner, tokens = texts.unpack(table.filter(pa.array(kind == SHARED)), TOKEN_BYTES)
        order = np.lexsort((tokens, owner))
        owner, tokens = owner[order], tokens[order]
        if len(owner):
            fresh = np.r_[True, (owner[1:] != owner[:-1]) | (tokens[1:] != tokens[:-1])]
            owner, tokens = owner[fresh], tokens[fresh]
        rows = [(key, sizes[key], texts.to_bytes(tokens[a:b], TOKEN_BYTES))
                for key, a, b in texts.groups(owner) if 100 * (b - a) >= percent * sizes[key]]
        return pa.table({"set_id": pa.array([r[0] for r in rows], pa.int64()),
                         "size": pa.array([r[1] for r in rows], pa.int64()),
                         "tokens": pa.array([r[2] for r in rows], pa.binary())})
    return run


def shared_token_sets(docs: DataFrame, text_col: str, n: int, percent: int, parts: int) -> DataFrame:
    """``set_id``, ``size`` and shared ``tokens`` of each set that can have a partner, found in ``parts`` parts of the tokens."""
    schema = f"{texts.PACKED}, kind int"
    packed = docs.select(text_col).mapInArrow(_pack_sets(n, parts), schema)
    settled = packed.groupBy("part").applyInArrow(_settle(parts), schema)
    return settled.groupBy("part").applyInArrow(_gather(percent), "set_id long, size long, tokens binary")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = b"".join(batch.column(0).to_pylist())
        tokens, counts = np.unique(texts.from_bytes(data, TOKEN_BYTES), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.astype(np.int64)), pa.array(counts, pa.int64())], ["token", "n"])


def frequent_tokens(sets: DataFrame, least: int = 16) -> np.ndarray:
    """Tokens in the frequent class, sorted: at most ``MOST_FREQUENT_TOKENS`` of them.

    A token counts as frequent when at least ``least`` sets hold it, or a 1 in
    ``MOST_FREQUENT_TOKENS`` share of all tokens if that is more.  The classes
    only decide which keys a set gets, never which sets link.
    """
    total = sets.agg(F.sum(F.length("tokens") / TOKEN_BYTES)).first()[0] or 0
    counts = sets.select("tokens").mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= max(least, int(total / MOST_FREQUENT_TOKENS) + 1)).select("token").toArrow()
    return np.sort(np.array(found["token"], np.int64).astype(np.uint64))


def prefix_keys(size: int, tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set of ``size`` tokens, of which ``tokens`` (sorted) are shared.

    A partner lacks at most ``size * (100 - percent) / 100`` of the tokens.  Keys
    are taken until more would have to be missing to avoid them all.  With pairs,
    a class of c tokens gives way only if c - 1 are missing.  The number of
    classes follows the size in powers of two; a set whose partners can lie in
    the next power gets keys for both.
    """
    may_lack = size - (percent * size + 99) // 100
    need = may_lack - (size - len(tokens)) + 1
    at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
    common = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
    rare, rest = tokens[~common][:need], tokens[common]
    power = size.bit_length() - 1
    keys = [texts.mix(rare)]
    if need > len(rare):
        for scale in {power, (100 * size // percent).bit_length() - 1}:
            classes = max(1, (1 << scale) // 8)
            of = texts.mix(rest + np.uint64(1)) % np.uint64(classes)
            again = np.ones(len(of), np.int64)
            again[np.unique(of, return_index=True)[1]] = 0
            end = int(np.searchsorted(np.cumsum(again), need - len(rare))) + 1
            order = np.argsort(of[:end], kind="stable")
            of, own = of[:end][order], rest[:end][order]
            for gap in range(1, len(own)):
                same = of[gap:] == of[:-gap]
                if not same.any():
                    break
                keys.append(texts.mix(texts.mix(own[:-gap][same]) + own[gap:][same] * np.uint64(2 * scale + 3)))
    return np.concatenate(keys)


def _key_rows(frequent, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = np.array(batch.column("set_id")), np.array(batch.column("size"))
            own = sizes - np.array([len(t) // TOKEN_BYTES for t in batch.column("tokens").to_pylist()], np.int64)
            keys = [prefix_keys(size, texts.from_bytes(data, TOKEN_BYTES), frequent.value, percent)
                    for size, data in zip(sizes.tolist(), batch.column("tokens").to_pylist(), strict=True)]
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), *(pa.array(np.repeat(x, [len(k) for k in keys])) for x in (ids, own))],
                    ["key", "set_id", "own"])
    return run


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Bit k tells whether an odd number of tokens fall on k: two sketches differ in no more bits than the sets in tokens."""
    places = (texts.mix(tokens) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * SKETCH_LONGS).astype(np.uint8) & 1).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [texts.from_bytes(t, TOKEN_BYTES) for t in batch.column("tokens").to_pylist()]
        bits = np.array([parity_sketch(t) for t in tokens], np.int64).reshape(-1, SKETCH_LONGS)
        own = np.array(batch.column("size")) - np.array([len(t) for t in tokens], np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("size"), pa.array(own), *(pa.array(b) for b in bits.T)],
                                         ["set_id", "size", "own", *(f"bits_{k}" for k in range(SKETCH_LONGS))])


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b, of_a, of_b = (batch.column(k).to_pylist() for k in range(6))
            linked = []
            for k in range(len(a)):
                both = len(np.intersect1d(texts.from_bytes(of_a[k], TOKEN_BYTES), texts.from_bytes(of_b[k], TOKEN_BYTES), True))
                linked.append(100 * both >= percent * (size_a[k] + size_b[k] - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of similar sets."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"),
                           F.col("tokens").alias(f"of_{name}"))

    # Only pairs of sizes that leave room for the threshold need their tokens.
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    return sized.select("a", "b", "size_a", "size_b", "of_a", "of_b").mapInArrow(_compare(percent), "a long, b long")


def similar_sets(sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every two similar sets, directly or through others."""
    spark = sets.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_tokens(sets))
    posts = written(sets.mapInArrow(_key_rows(frequent, percent), "key long, set_id long, own long").distinct(), folder, "keys")
    # Similar sets are likely to agree on their smallest key, so stars under one key each join most of a group.
    picks = posts.groupBy("set_id", "own").agg(*[F.min_by("key", F.xxhash64("key", F.lit(step))).alias(f"key_{step}") for step in range(STAR_PASSES)])
    picks = picks.select("set_id", "own", F.explode(F.array_distinct(F.array(*[f"key_{step}" for step in range(STAR_PASSES)]))).alias("key"))
    heads = picks.groupBy("key").agg(F.min_by("set_id", F.struct("own", "set_id")).alias("a"))
    stars = picks.join(heads, "key").where("a != set_id").select("a", F.col("set_id").alias("b")).distinct()
    links = written(_linked(stars, sets, percent), folder, "stars")
    labels = connected_components(links, f"{folder}/stars-joined")
    posts = (posts.select("key", "set_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("key", "set_id", F.coalesce("component", "set_id").alias("label")))
    # Sets that are known to be in one component need no comparison.
    open_keys = posts.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    sketches = sets.mapInArrow(_sketches, "set_id long, size long, own long, " + ", ".join(f"bits_{k} long" for k in range(SKETCH_LONGS)))
    posts = written(posts.join(open_keys, "key").join(sketches, "set_id"), folder, "open-keys")
    other = posts.select("key", *[F.col(c).alias(f"other_{c}") for c in posts.columns if c != "key"])
    apart = sum((F.bit_count(F.col(f"bits_{k}").bitwiseXOR(F.col(f"other_bits_{k}"))) for k in range(SKETCH_LONGS)), F.col("own") + F.col("other_own"))
    rest = (posts.join(other, "key").where((F.col("set_id") < F.col("other_set_id")) & (F.col("label") != F.col("other_label"))
                                           & (apart * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)))
            .select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b")).distinct())
    return links.unionByName(_linked(rest, sets, percent))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of
    both; ``component_id`` is the smallest id reachable by links, its own
    included.  Null and wordless texts have no shingles and link with nothing.
    Rows are kept as they are: repeated ids give repeated rows, a null id stays
    null and is never chosen over another id.  Other columns are not read.
    """
    folder = new_run_dir(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    members = written(docs.mapInArrow(_describe(n), "id long, n_shingles long, set_id long"), folder, "members")
    parts = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // PART_TOKENS
    sets = written(shared_token_sets(docs, "text", n, percent, parts), folder, "sets")
    groups = connected_components(similar_sets(sets, folder, percent), folder)
    placed = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    first = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    return placed.join(first, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("first", "id").alias("component_id"))
