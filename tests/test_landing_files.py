"""Raw order files: listed, unpacked, loaded once and taken to the star."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderstar import jobs
from orderstar.schemas import JSON_KEYS

HEADER = ",".join(f"c{k}" for k in range(16)) + "\n"
# Made-up orders; the damaged and malformed ones are invented for the test.
LINE = 'O1,"Ann, B",B/M/C/8GB/128GB,2,100,200,"NULL",180.00,32.40,2024-01-05,Paid,Delivered,UPI,P,,"1 Road\nTown ""x"""\n'
OBJECT = dict(zip(JSON_KEYS, ["F1", "Zoé", "B/M/C/8GB/128GB", "2", 100, 200, None, 180.5, 32.4, "2024-01-05", "Paid", "Delivered",
                              "Card", "P", "1", "Rue"], strict=True))


def _parquet(*columns: str) -> bytes:
    whole = {"Quantity": 1, "Price per Unit": 5, "Total Price": 5}
    table = pa.table({c: [whole.get(c, "x")] * 3 for c in columns})
    out = io.BytesIO()
    pq.write_table(table, out)
    return out.getvalue()


@pytest.fixture()
def folder():
    root = Path(tempfile.mkdtemp(prefix="landing-"))
    array = json.dumps([OBJECT, OBJECT], indent=1, ensure_ascii=False).encode()
    files = {
        "source=IN/format=csv/good.csv": (HEADER + LINE + LINE).encode(),
        "source=IN/format=csv/resent/packed.csv.gz": gzip.compress((HEADER + LINE).replace("\n", "\r\n").encode()),
        "source=IN/format=csv/empty.csv": HEADER.encode(),
        "source=IN/format=csv/cut.csv": (HEADER + LINE)[:-9].encode(),
        "source=IN/format=csv/short.csv": (HEADER + LINE + "O2,x\n").encode(),
        "source=IN/format=csv/word.csv": (HEADER + LINE.replace(",2,", ",two,")).encode(),
        "source=IN/format=csv/upload.csv.tmp": b"O1",
        "source=FR/format=json/good.json": array,
        "source=FR/format=json/none.json": b"[ ]",
        "source=FR/format=json/cut.json": array[:-20],
        "source=FR/format=json/cut.json.gz": gzip.compress(array)[:-12],
        "source=FR/format=json/words.json": b'["a"]',
        "source=FR/format=json/word.json": json.dumps([OBJECT | {"Quantity": "deux"}]).encode(),
        "source=US/format=parquet/good.parquet": _parquet("Phone", "Order ID", "Quantity"),
        "source=US/format=parquet/cut.parquet": _parquet("Phone", "Order ID")[:-30],
    }
    for name, content in files.items():
        path = root / "sales" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def test_star_from_raw_files_holds_every_dated_order(spark, sf0001):
    report = jobs.landing_load_report(spark, sf0001).collect()
    loaded = jobs.ingest_landing_files(spark, sf0001)
    assert loaded.count() == sum(r.record_count for r in report) > 0 and {r.reason for r in report} == {None, "unreadable", "malformed"}
    star = jobs.landing_to_star(spark, sf0001)
    paid = loaded.where("payment_status = 'Paid' AND shipping_status = 'Delivered' AND order_dt IS NOT NULL")
    assert 0 < star.count() <= paid.count()
    columns = ["country", "customer_name", "contact_no", "shipping_address", "mobile_key", "payment_provider", "order_dt"]
    assert star.select(columns).exceptAll(paid.select(columns)).count() == 0
