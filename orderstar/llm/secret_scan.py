"""Secret scan with corpus-wide ownership frequency.

Patterns find candidates in every text, and all of them are reported.  How many
repositories and owners hold the same value tells copied examples from live
credentials, which few of either hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret, and how long that must be."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE_KINDS = (Kind("assign", ASSIGNMENT, 2, 8), Kind("access", "AKIA[A-Z0-9]+", 0, 16), Kind("hex", "[0-9a-f]{32,}", 0, 32))
# Formats of issued credentials: private key headers, signed web tokens, and tokens with a vendor's prefix.
LOOSE_KINDS = (
    Kind("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\\s*[A-Za-z0-9+/=]{16,}"),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Kind("vendor_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
)


def spans(text: Column, kind: Kind, rank: int) -> Column:
    """Start, end (exclusive, in code points) and value of each match, leftmost first and not overlapping.

    Matches and the gaps between them add up to the text, so their lengths give the places.
    """
    pattern = F.lit(kind.pattern)
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, kind.pattern, -1)
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    placed = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + p["gap"] + F.length(p["match"])).alias("at"),
            F.array_append(done["spans"], F.struct(
                (done["at"] + p["gap"]).alias("start"), F.lit(rank).alias("rank"), (done["at"] + p["gap"] + F.length(p["match"])).alias("end"),
                (F.regexp_extract(p["match"], kind.pattern, kind.group) if kind.group else p["match"]).alias("value"))).alias("spans")),
        lambda done: done["spans"])
    return F.when(text.rlike(kind.pattern), F.filter(placed, lambda s: F.length(s["value"]) >= kind.least)).otherwise(empty)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str = "doc_id",
                 kinds: tuple[Kind, ...] = BASE_KINDS + LOOSE_KINDS, few_owners: int = 2, few_repositories: int = 10) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, sorted by start and kind.

    A span has ``start``, ``end``, ``kind``, ``repositories`` and ``owners`` that
    hold its value, and ``live``: at most ``few_owners`` owners and
    ``few_repositories`` repositories hold it.  Values themselves are not returned.
    Null texts have no spans, a null owner counts as one owner, and equal rows
    count once but are all returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col, owner_col, repo_col).alias("row"),
                       F.col(text_col).alias("text"), F.col(owner_col).alias("owner"), F.col(repo_col).alias("repo"))
    found = rows.select("row", "owner", "repo", F.explode(F.concat(*[spans(F.col("text"), k, r) for r, k in enumerate(kinds)])).alias("span"))
    # The value goes on as a hash: secrets are neither shuffled nor kept.
    found = found.select("row", F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"),
                         F.coalesce(F.col("repo").cast("string"), F.lit("")).alias("repo"), "span.start", "span.rank", "span.end",
                         F.sha2("span.value", 256).alias("value")).distinct()
    # A value that very many documents copy is counted in steps, each combined before its shuffle.
    held = (found.select("value", "owner", "repo").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    names = F.array(*[F.lit(k.name) for k in kinds])
    known = found.join(held, "value").withColumn("live", (F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories))
    listed = known.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "rank", "end", F.get(names, F.col("rank")).alias("kind"), "repositories", "owners", "live"))).alias("spans"))
    return (rows.select("id", "row").join(listed, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans")))
