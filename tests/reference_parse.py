"""A plain-Python reading of the message rules, used as a brute-force reference."""

from __future__ import annotations

import datetime as dt
import json
import re

TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?\Z")


def event_time(text):
    if not isinstance(text, str):
        return None
    m = TIME.match(text.strip(" "))
    if not m:
        return None
    day, hm, sec, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{day}T{hm or '00:00'}{sec or ':00'}")
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None


def _double(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def line_items(payload: bytes | None):
    """The 14-column line items of one payload."""
    if payload is None:
        return []
    try:
        obj = json.loads(bytes(payload).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return []
    if not isinstance(obj, dict):
        return []
    orders = obj.get("orders")
    if not isinstance(orders, list) or not orders or not all(e is None or isinstance(e, dict) for e in orders):
        return []
    market = obj.get("market_data") if isinstance(obj.get("market_data"), dict) else {}
    mcc = _int(market.get("mcc"))
    mcc = mcc if mcc is not None and -32768 <= mcc <= 32767 else None
    out = []
    for e in orders:
        e = e or {}
        out.append(
            (
                _text(obj.get("transaction")),
                event_time(obj.get("transaction_time")),
                _text(obj.get("card")),
                _text(obj.get("card_bank")),
                _text(obj.get("payment_system")),
                _text(market.get("market")),
                _text(market.get("name_market")),
                mcc,
                _text(market.get("address")),
                _text(e.get("position")),
                _double(e.get("cost")),
                _text(e.get("category")),
                _text(e.get("barcode")),
                _text(e.get("type")),
            )
        )
    return out
