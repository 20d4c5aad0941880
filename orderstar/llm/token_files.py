"""Token ids of a corpus as Parquet list columns, in document order.

Ids are dictionary-encoded (two bytes each or less), lengths and offsets are
delta-encoded, row groups hold a set number of tokens, and page indexes let a
reader fetch single documents or only their lengths.
"""

from __future__ import annotations

import os
import posixpath
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderstar.llm.storage import open_store, publish, written

GROUP_TOKENS = 4 << 20
CACHED_PIECES = 400_000
NEW_PIECES = 100_000
MANIFEST = "part int, name string, documents long, tokens long"
FILE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of frequent pieces.

    Such a tokenizer never joins a space to what stands before it, except for
    further white space.  A text can therefore be cut before each single space
    and the ids of its pieces put together.  Ids are little-endian, four bytes.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        # Known pieces that only one batch has held so far, oldest first.
        self.once: dict[str, None] = {}
        # Each character of a byte-level token stands for one byte.
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.lengths[number] = len(token)

    def _learn(self, words: list[str]) -> None:
        """Encode new pieces, each with the space before it.

        Pieces without other white space go many to a text, and the token
        lengths tell them apart again.
        """
        plain, rest = [], []
        for word in words:
            (plain if word.split() == [word] else rest).append(word)
        runs = [" " + " ".join(plain[k:k + 256]) for k in range(0, len(plain), 256)]
        ids = np.array([i for run in self._ids(runs) for i in run], np.int64)
        ends = np.cumsum([len(w.encode("utf-8")) + 1 for w in plain])
        cuts = [0, *((np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1) * 4).tolist()]
        data = ids.astype("<u4").tobytes()
        self.known.update((word, data[cuts[k]:cuts[k + 1]]) for k, word in enumerate(plain))
        self.known.update(zip(rest, self._direct([" " + w for w in rest]), strict=True))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._ids(texts)]

    def _forget(self, seen: set[str]) -> None:
        """Make room, first among pieces that never came again."""
        for word in seen & self.once.keys():
            del self.once[word]
        if len(self.once) > NEW_PIECES:
            for word in list(islice(self.once, len(self.once) - NEW_PIECES // 2)):
                del self.once[word], self.known[word]
        if len(self.known) > CACHED_PIECES:
            # Frequent pieces came first.
            self.known = dict(islice(self.known.items(), CACHED_PIECES // 2))
            self.once = {word: None for word in self.once if word in self.known}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [t.split(" ") for t in texts]
        # In a run of spaces only the last one belongs to the next word, so such texts are encoded whole.
        whole = [words.count("") > (words[0] == "") for words in cut]
        seen = set().union(*(words for words, w in zip(cut, whole, strict=True) if not w))
        self._forget(seen)
        new = seen - self.known.keys()
        self._learn(list(new))
        self.once.update(dict.fromkeys(new))
        heads = self._direct([text if w else words[0] for text, words, w in zip(texts, cut, whole, strict=True)])
        return [head if w else head + b"".join(map(self.known.__getitem__, islice(words, 1, None)))
                for head, words, w in zip(heads, cut, whole, strict=True)]


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of this process, which later tasks find with its pieces known."""
    return PieceEncoder(definition)


def _write(folder: str, definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        task, encoder = TaskContext.get(), piece_encoder(definition.value)
        name = f"tokens-{task.partitionId():05d}.parquet"
        draft = posixpath.join(root, "drafts", f"{name}.{task.taskAttemptId()}")
        end = np.array([end_id], "<u4").tobytes()
        writer, ids, encoded, held, total, count = None, [], [], 0, 0, 0

        def group() -> pa.Table:
            sizes = np.array([len(e) // 4 for e in encoded], np.int64)
            ends = np.cumsum(sizes)
            values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            return pa.table([pa.array(ids, pa.int64()), pa.array(total - ends[-1] + ends - sizes), pa.array(sizes),
                             pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values)], schema=FILE_SCHEMA)

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                for doc, found in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    ids.append(doc)
                    encoded.append(found + end)
                    held += len(found) // 4 + 1
                    total += len(found) // 4 + 1
                    count += 1
                    if held >= GROUP_TOKENS:
                        writer = writer or _writer(store, draft)
                        writer.write_table(group())
                        ids, encoded, held = [], [], 0
        if count:
            writer = writer or _writer(store, draft)
            if ids:
                writer.write_table(group())
            writer.close()
            publish(store, draft, posixpath.join(root, "tokens", name))
            yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "name": [name],
                                              "documents": pa.array([count], pa.int64()), "tokens": pa.array([total], pa.int64())})
    return run


def _writer(store, path: str) -> pq.ParquetWriter:
    store.create_dir(posixpath.dirname(path), recursive=True)
    delta = {c: "DELTA_BINARY_PACKED" for c in ("doc_id", "offset", "n_tokens")}
    return pq.ParquetWriter(path, FILE_SCHEMA, filesystem=store, compression="zstd", use_dictionary=["ids.list.element"],
                            column_encoding=delta, write_page_index=True, data_page_size=256 << 10)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> DataFrame:
    """Encode every whole text and return the files with ``first``, the number of ids before each.

    Files follow each other in ascending document id (nulls first, equal ids by
    text), as do the rows in them; each document ends with ``end_id``.  Null texts
    are empty.  ``folder`` must be shared by all machines.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id", "text"))
    files = written(ordered.mapInArrow(_write(folder, definition, end_id), MANIFEST), folder, "manifest")
    store, root = open_store(folder)
    # Without documents there are no files, but still a folder to read.
    store.create_dir(posixpath.join(root, "tokens"), recursive=True)
    # One row per file, so a single ordered window is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    Only the columns that are used are read.
    """
    rows = (files.sparkSession.read.schema("doc_id long, offset long, n_tokens long, ids array<int>").parquet(f"{folder}/tokens")
            .withColumn("name", F.col("_metadata.file_name")))
    return rows.join(files.select("name", "first"), "name").select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids")


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        values = np.asarray(lists.values, "<i4")
        ends = np.asarray(lists.offsets)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` instead of the ids: the checksum of a document's ids as little-endian 32-bit integers."""
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(_checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
