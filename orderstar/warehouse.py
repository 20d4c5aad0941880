"""A warehouse of Parquet tables under one root folder.

Layers are folders: ``source/`` (typed, keyed loads), ``curated/``
(per-country snapshots), ``consumption/`` (dimensions and the fact) and
``audit/`` (load ledger, rejected files, quarantined records).  One writer at a
time is assumed.

* A snapshot is a new folder ``version=<n>`` beside the older ones.  Spark marks a
  finished folder, and readers take the newest finished one, so a write that
  stops midway leaves the table as it was.
* What a load adds to the audit tables lies in folders of its own, which readers
  see once the load is committed by a single one-row file.  A stopped load is
  invisible everywhere, and its successor overwrites what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = {
    "in_sales_order": "source", "us_sales_order": "source", "fr_sales_order": "source",
    "exchange_rate": "source",
    "in_curated": "curated", "us_curated": "curated", "fr_curated": "curated",
    "region_dim": "consumption", "product_dim": "consumption", "promo_code_dim": "consumption",
    "customer_dim": "consumption", "payment_dim": "consumption", "date_dim": "consumption",
    "sales_fact": "consumption",
    "load_ledger": "audit", "rejected_files": "audit", "quarantine": "audit",
}

LOAD_TABLES = tuple(name for name, layer in LAYERS.items() if layer == "audit")


class Warehouse:
    """Table paths, existence checks, and snapshot, append and load writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{LAYERS.get(table, 'misc')}/{table}"

    def _folder(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _fs_exists(self, path: str) -> bool:
        fs, hpath = self._folder(path)
        return fs.exists(hpath)

    def _numbers(self, table: str, kind: str) -> list[int]:
        """Numbers of the folders ``<kind>=<n>``, unfinished ones included."""
        fs, hpath = self._folder(self.path(table))
        names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
        return sorted(int(n.removeprefix(f"{kind}=")) for n in names if n.startswith(f"{kind}="))

    def _versions(self, table: str) -> list[int]:
        return self._numbers(table, "version")

    def load_folders(self, table: str) -> list[int]:
        """Numbers of the loads that have a folder in a source table."""
        return self._numbers(table, "load_id")

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.path(table)}/version={version}"

    def current(self, table: str) -> str | None:
        """The folder of the newest finished snapshot."""
        for version in reversed(self._versions(table)):
            path = self._version_path(table, version)
            if self._fs_exists(f"{path}/_SUCCESS"):
                return path
        return None

    def read(self, table: str) -> DataFrame | None:
        """The table, or None when nothing has been written yet."""
        if table in LOAD_TABLES:
            loads = self.committed()
            if not loads or not self._fs_exists(self.path(table)):
                return None
            return self.spark.read.parquet(self.path(table)).where(F.col("commit").isin(loads)).drop("commit")
        path = self.current(table)
        return self.spark.read.parquet(path) if path else None

    def write_snapshot(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the table whole and return it read back."""
        path = self._version_path(table, max(self._versions(table), default=0) + 1)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to the current snapshot in one write (an empty input adds no rows)."""
        df.write.mode("append").parquet(self.current(table) or self._version_path(table, max(self._versions(table), default=0) + 1))

    def committed(self) -> list[int]:
        """Numbers of the committed loads, one per run and table."""
        path = f"{self.root}/audit/commits"
        return sorted(r[0] for r in self.spark.read.parquet(path).distinct().collect()) if self._fs_exists(path) else []

    def add_load(self, load_id: int, tables: dict[str, DataFrame]) -> None:
        """Write what a load adds to audit tables, then make all of it visible at once."""
        for table, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.path(table)}/commit={load_id}")
        self.spark.range(load_id, load_id + 1, 1, 1).write.mode("append").parquet(f"{self.root}/audit/commits")
