"""Written tables that cut long lineages, and files that tasks write themselves."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` (a new shared run folder) and read it back.

    Later steps then start from files that outlive any executor instead of
    repeating the work before them.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it; Hadoop's ``s3a`` is plain S3 here."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri)


def publish(store: fs.FileSystem, draft: str, final: str) -> None:
    """Put a finished file in place; a task that runs again replaces its own earlier file."""
    store.create_dir(posixpath.dirname(final), recursive=True)
    store.move(draft, final)
