"""Plain-Python statements of the message and settlement-line rules, for checking the Spark jobs
on small tables row by row."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TEXT_FIELDS = ("transaction_id", "user_id", "currency", "merchant_name", "merchant_category",
               "card_type", "transaction_type")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
                 r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:\.\d+)?)?)?)?", re.ASCII)
CENT = Decimal("0.01")
JS_SPACE = "\t\n\x0b\x0c\r \xa0          " \
           "      　﻿"
NUMBER = re.compile(r"[+-]?(?:Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)", re.ASCII)


def _no_constants(name):
    raise ValueError(name)


def parse_iso(text):
    if text.endswith(" UTC"):
        text = text[:-4]
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    us = int((frac or "0")[:6].ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), us)
    except ValueError:
        return None


def decode(data: bytes):
    """(reason, row) for one message; row is the ten transaction values when accepted."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=_no_constants)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    for k in TEXT_FIELDS:
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return "bad_json", None
    amount = obj.get("amount")
    if amount is not None and (isinstance(amount, bool) or not isinstance(amount, (int, Decimal))):
        return "bad_json", None
    ts = obj.get("timestamp")
    when = parse_iso(ts) if isinstance(ts, str) else None
    if when is None:
        return "bad_timestamp", None
    flag = obj.get("is_flagged")
    row = {k: obj.get(k) for k in TEXT_FIELDS}
    row["amount"] = None if amount is None else Decimal(amount).quantize(CENT, ROUND_HALF_UP)
    row["is_flagged"] = bool(flag)
    row["timestamp"] = when
    return None, row


def js_trim(s: str) -> str:
    return s.strip(JS_SPACE)


def _amount(field: str):
    m = NUMBER.match(field.lstrip(JS_SPACE))
    if not m:
        return Decimal("0.00")
    text = m.group(0)
    if "Infinity" in text:
        return None
    value = Decimal(text)
    if value == 0:
        return Decimal("0.00")
    try:
        q = value.quantize(CENT, ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 16 else None


def parse_line(line: str):
    """(reason, row) for one settlement line."""
    f = line.split(",")
    if f[0] == "settlement_id":
        return "header", None
    if len(f) < 10:
        return "short_row", None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", js_trim(f[6]), re.ASCII)
    try:
        date = dt.date(*map(int, m.groups())) if m else None
    except ValueError:
        date = None
    if date is None:
        return "bad_date", None
    return None, (js_trim(f[0]), js_trim(f[1]), _amount(f[2]), _amount(f[3]), _amount(f[4]),
                  js_trim(f[5]).upper(), date, js_trim(f[7]), js_trim(f[8]), js_trim(f[9]))
