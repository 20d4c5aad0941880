"""WARC archives with Zstandard compression and a dictionary of their own.

Each archive starts with a skippable frame that holds a dictionary built from
its records, followed by one frame per record, so a record can be read alone.
Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import io
import posixpath
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import open_store, publish, written

DICTIONARY_FRAME = 0x184D2A5D
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, records long"
RECORDS = "page_id {id}, record_type string, target string, payload_digest string, payload_bytes long, refers_to {id}, payload binary"


def warc_record(page: str, target: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One response or revisit record.  A revisit has the HTTP headers, ``size`` included, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if target:
        # A header is one line; white space and control characters cannot stand in a URI.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", target))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL_PAYLOAD}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary of the records, or nothing if they are too few or too alike to train on."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _write(folder: str, date: str, sample_bytes: int, dictionary_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.warc.zst"
        draft = posixpath.join(root, "drafts", f"{name}.{task.taskAttemptId()}")
        store.create_dir(posixpath.dirname(draft), recursive=True)
        out, packer, waiting, held, count = None, None, [], 0, 0

        def start():
            learned = build_dictionary(waiting, dictionary_bytes)
            stream = store.open_output_stream(draft, compression=None)
            stream.write(struct.pack("<II", DICTIONARY_FRAME, len(learned)) + learned)
            own = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
            for record in waiting:
                stream.write(own.compress(record))
            return stream, own

        for batch in batches:
            for page, target, payload, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                record = warc_record("" if page is None else str(page), target, payload or b"", size,
                                     base64.b32encode(bytes.fromhex(digest)).decode(),
                                     None if refers_to is None else str(refers_to), date)
                count += 1
                if out is not None:
                    out.write(packer.compress(record))
                    continue
                waiting.append(record)
                held += len(record)
                if held >= sample_bytes:
                    out, packer = start()
                    waiting = []
        if count:
            if out is None:
                out, _ = start()
            out.close()
            publish(store, draft, posixpath.join(root, "archives", name))
            yield pa.RecordBatch.from_pydict({"archive": [f"archives/{name}"], "records": pa.array([count], pa.int64())})
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit_bytes: int = 0, date: str | None = None, sample_bytes: int = 4 << 20,
                   dictionary_bytes: int = 64 << 10) -> DataFrame:
    """Write every page below ``folder`` and return the list of archives with their record counts.

    Of pages with equal payloads of ``least_revisit_bytes`` bytes or more, the one
    with the largest id is the response and the others are revisits of it; smaller
    payloads are always responses.  A null payload is empty.  Rows that repeat an
    id are written as often; rows with a null id are responses.  A task holds at
    most ``sample_bytes`` of records, to train its dictionary.  ``folder`` must be
    shared by all machines; a task that runs again replaces its own archive.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("target"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    # Copies of one payload can be very many: the largest id is found by partial sums, not in one group.
    kept = rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest").agg(F.max("page").alias("kept"))
    placed = rows.join(kept, "digest", "left").select(
        "page", "target", F.when(F.col("kept").isNull() | (F.col("page") == F.col("kept")) | F.col("page").isNull()
                                 | (F.length("payload") < least_revisit_bytes), F.col("payload")).alias("payload"),
        F.length("payload").alias("size"), "digest",
        F.when((F.col("page") != F.col("kept")) & (F.length("payload") >= least_revisit_bytes), F.col("kept")).alias("refers_to"))
    return written(placed.mapInArrow(_write(folder, date, sample_bytes, dictionary_bytes), MANIFEST), folder, "manifest")


def read_records(data: io.BufferedReader) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record in an archive."""
    magic, size = struct.unpack("<II", data.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    learned = data.read(size)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
    stream = io.BufferedReader(unpacker.stream_reader(data, read_across_frames=True), 1 << 20)

    def headers(source: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while (line := source.readline().decode("utf-8", "surrogatepass").rstrip("\r\n")):
            key, _, value = line.partition(": ")
            found[key] = value
        return found

    while (version := stream.readline()):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version line")
        head = headers(stream)
        block = io.BytesIO(stream.read(int(head["Content-Length"])))
        stream.read(4)
        block.readline()
        yield head, headers(block), block.read()


def _read(folder: str, kind: pa.DataType):
    def page(value: str | None) -> int | str | None:
        text = (value or "")[len("<urn:page:"):-1]
        return None if not text else text if pa.types.is_string(kind) else int(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        schema = pa.schema([("page_id", kind), ("record_type", pa.string()), ("target", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("refers_to", kind), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(posixpath.join(root, name), compression=None) as data:
                    for head, http, payload in read_records(data):
                        rows.append({"page_id": page(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
                                     "target": head.get("WARC-Target-URI"), "payload_digest": head["WARC-Payload-Digest"][5:],
                                     "payload_bytes": int(http["Content-Length"]), "refers_to": page(head.get("WARC-Refers-To")),
                                     "payload": payload if head["WARC-Type"] == "response" else None})
                        held += len(payload)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(manifest: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every record of the listed archives; each archive is read by one task.

    ``payload`` is null for revisits; size and digest are always those of the full payload.
    """
    kind = pa.string() if id_type == "string" else pa.int64()
    files = manifest.select("archive")
    return files.repartition(max(1, files.count())).mapInArrow(_read(folder, kind), RECORDS.format(id=id_type))
