"""Builders for small hand-made inputs; every message and row they make is invented for the tests."""

from __future__ import annotations

import datetime as dt
import json

from shoplens.sources.tables import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)


def messages(spark, values, partition: int = 0, start_offset: int = 0, times=None):
    """Messages at consecutive offsets; ``values`` are dicts (dumped as JSON) or raw text."""
    rows = []
    for i, v in enumerate(values):
        text = v if isinstance(v, str) else json.dumps(v, ensure_ascii=False)
        when = times[i] if times else BASE + dt.timedelta(seconds=i)
        rows.append((start_offset + i, partition, when, text))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC ``yyyy-MM-dd HH:mm:ss`` time."""
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def log(mid, ts, page=True, last=None, uid=None, **common):
    """A page log record; ``page=False`` makes a start-up log, ``last`` sets last_page_id."""
    rec = {"common": {"mid": mid, **({"uid": uid} if uid else {}), **common}, "ts": ts}
    if page is True:
        rec["page"] = {"page_id": "home"} if last is None else {"page_id": "home", "last_page_id": last}
    elif isinstance(page, dict):
        rec["page"] = page
    return rec


def envelope(table, op, rows, es=1, pk=("id",)):
    """A change envelope as the change topic carries it."""
    return {"data": rows, "database": "shopdb", "es": es, "isDdl": op == "ALTER", "pkNames": list(pk),
            "table": table, "type": op}
