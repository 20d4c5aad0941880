"""Order-free comparison of query results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def normalize(rows, columns, places: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in rows)


def diff(spark_rows, ref_rows, columns, places: int = 6):
    """Rows only in the query result and rows only in the expected rows."""
    a = normalize(spark_rows, columns, places)
    b = normalize(ref_rows, columns, places)
    return list((a - b).elements()), list((b - a).elements())


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]
