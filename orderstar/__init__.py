"""orderstar: multi-country phone sales feeds to a star schema, on Spark.

The package loads landed order feeds (CSV, Parquet and JSON records with file
lineage), keeps each day's newest paid and delivered orders, converts amounts
to US dollars at daily rates in exact decimal arithmetic, and maintains the
region, product, promotion, customer, payment and calendar dimensions around
a sales fact table.  Everything runs as DataFrame operations, so Catalyst and
adaptive execution plan the work.

Layout:
    sources/     readers for landed feed tables and raw landing files
    functions/   column expressions: strict parsing, money, calendar, digests
    operators/   reusable DataFrame operators (latest delivery, key assignment,
                 size-checked broadcast, member anti-join, top-k)
    plans/       the jobs: ingest, curate, dimensions, fact, reports, audits
    streaming/   Structured Streaming variants of ingest and daily revenue
"""

from orderstar.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
