"""Benchmark decontamination with SimHash windows.

A benchmark item leaks when a stretch of a document, as many words long, has
nearly the same shingles.  Stretches are placed where document and item share a
shingle, which no similar stretch can avoid.  Each gets a SimHash fingerprint.
Fingerprints are looked up by blocks: if two of them differ in at most
``radius`` bits, at least one of the blocks differs in at most
``radius // BLOCKS`` bits, and all such variants of the items' blocks are
indexed.  What the lookup returns is verified by exact weighted similarity.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.columns import ngram_hashes, words
from orderstar.llm.storage import written
from orderstar.session import new_run_dir

BLOCKS, BLOCK_BITS = 4, 16
BROADCAST_ROWS = 4_000_000
FULL_WEIGHT = 4


def _shingled(table: DataFrame, text: Column, n: int, *keep: str) -> DataFrame:
    """``keep``, ``n_words`` and the ``shingles`` of every text, lower-cased."""
    hashed = table.select(*keep, F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.select(*keep, F.size("hashes").alias("n_words"), ngram_hashes(F.col("hashes"), n).alias("shingles"))


def row_key(id_col: str, text_col: str) -> Column:
    """The key by which results name a row: a hash of its id and text."""
    return F.xxhash64(id_col, text_col)


def small_enough(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table marked for broadcasting if it has at most ``rows`` (narrow) rows; else the planner decides."""
    return F.broadcast(table) if table.count() <= rows else table


def fingerprints(shingles: DataFrame, *keys: str) -> DataFrame:
    """The 64-bit SimHash of each group of ``shingle`` and ``weight`` rows.

    Each of 32 sums holds two counters, so a group may weigh up to 2**31 - 1, more
    than the shingles of any text that fits in a row.
    """
    lanes = F.lit(0x0000000100000001)
    sums = shingles.groupBy(*keys).agg(F.sum("weight").alias("total"), *[
        F.sum(F.shiftrightunsigned("shingle", k).bitwiseAND(lanes) * F.col("weight")).alias(f"lane_{k}") for k in range(32)])
    bits = [F.when(F.shiftrightunsigned(f"lane_{k}", 32 * j).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("total"), F.shiftleft(F.lit(1).cast("long"), k + 32 * j))
            .otherwise(F.lit(0).cast("long")) for j in range(2) for k in range(32)]
    blocks = []
    for j in range(BLOCKS):
        own = bits[16 * j]
        for bit in bits[16 * j + 1:16 * j + 16]:
            own = own.bitwiseOR(bit)
        blocks.append(F.shiftrightunsigned(own, 16 * j).cast("int").alias(f"block_{j}"))
    return sums.select(*keys, *blocks)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", n: int = 5, similarity: float = 0.8, radius: int = 15) -> DataFrame:
    """Leaked benchmark items: ``id_col``, ``item_col``, ``word_start``, ``n_words``, ``similarity`` and the document's ``row`` key.

    One row per document and item, at the most similar (then first) stretch.
    Shingles of ``n`` lower-cased words weigh less the more items share them.
    Items of under ``n`` words only match documents of exactly those words.  Null
    and wordless texts match nothing.  Equal rows of ``docs`` give one result.
    Items are told apart by id and text, so an id may be null or come again.
    """
    folder = new_run_dir(docs.sparkSession, "leaks")
    given = benchmark.select(row_key(item_col, item_text_col).alias("item"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    items = _shingled(given, F.col("text"), n, "item").where("n_words > 0")
    parts = items.select("item", "n_words", F.posexplode("shingles").alias("item_at", "shingle"))
    weights = parts.groupBy("shingle").agg(F.greatest(F.lit(1), F.floor(FULL_WEIGHT / F.count_distinct("item"))).cast("long").alias("weight"))
    parts = written(parts.join(weights, "shingle"), folder, "items")

    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    places = (_shingled(rows, F.col("text"), n, "row").select("row", F.col("n_words").alias("doc_words"), F.posexplode("shingles").alias("at", "shingle")))
    # A stretch starts where the shared shingle puts the item, within the document.
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("doc_words") - F.col("n_words")))
    stretches = written(places.join(small_enough(parts.select("shingle", "item_at", "n_words")), "shingle")
                        .select("row", start.alias("start"), "n_words").distinct(), folder, "stretches")

    near = rows.select("row", "text").join(small_enough(stretches.select("row").distinct()), "row", "left_semi").dropDuplicates(["row"])
    cut = (_shingled(near, F.col("text"), n, "row").select("row", "shingles").join(stretches, "row")
           .select("row", "start", "n_words", F.explode(F.array_distinct(F.slice(
               "shingles", F.col("start") + 1, F.greatest(F.col("n_words") - n + 1, F.lit(1))))).alias("shingle")))
    known = parts.select("shingle", "weight").distinct()
    windows = written(cut.join(small_enough(known), "shingle", "left").withColumn("weight", F.coalesce("weight", F.lit(FULL_WEIGHT))), folder, "windows")
    own = parts.select("item", "n_words", "shingle", "weight").distinct()

    variants = [0] + [sum(1 << b for b in bits) for size in range(1, radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), size)]
    by_block = F.explode(F.array(*[F.struct(F.lit(j).alias("block"), F.col(f"block_{j}").alias("value")) for j in range(BLOCKS)])).alias("key")
    sides = [fingerprints(windows, "row", "start", "n_words"), fingerprints(own, "item", "n_words")]
    of_window, of_item = (s.select(*[c for c in s.columns if not c.startswith("block_")],
                                   F.struct(*[f"block_{j}" for j in range(BLOCKS)]).alias("print"), by_block) for s in sides)
    index = (of_item.select("item", "n_words", F.col("print").alias("item_print"), "key.*", F.explode(F.lit(variants)).alias("flip"))
             .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
    apart = sum((F.bit_count(F.col(f"print.block_{j}").bitwiseXOR(F.col(f"item_print.block_{j}"))) for j in range(BLOCKS)), F.lit(0))
    pairs = (of_window.select("row", "start", "n_words", "print", "key.*").join(index, ["n_words", "block", "value"])
             .where(apart <= radius).select("row", "start", "n_words", "item").distinct())

    # Weighted Jaccard similarity: what both hold against what either holds.
    total = own.groupBy("item").agg(F.sum("weight").alias("item_total"))
    held = windows.groupBy("row", "start", "n_words").agg(F.sum("weight").alias("window_total"))
    both = (pairs.join(windows, ["row", "start", "n_words"]).join(own.select("item", "shingle"), ["item", "shingle"])
            .groupBy("row", "start", "n_words", "item").agg(F.sum("weight").alias("both")))
    scored = (both.join(held, ["row", "start", "n_words"]).join(total, "item")
              .withColumn("similarity", F.col("both") / (F.col("window_total") + F.col("item_total") - F.col("both")))
              .where(F.col("similarity") >= similarity))
    best = scored.groupBy("row", "item").agg(F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start"))).alias("best"))
    names = rows.select("row", "id").distinct()
    return names.join(best.join(given.select("item", "item_id"), "item"), "row").select(
        F.col("id").alias(id_col), F.col("item_id").alias(item_col), F.col("best.start").alias("word_start"), "best.n_words", "best.similarity", "row")
