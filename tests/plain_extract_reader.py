"""A plain-Python reading of export lines, line by line, to check the Spark parser against."""
from __future__ import annotations

import calendar
import re
from datetime import date


def split(text):
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def parse_date(t):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        mo, d, y = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1]) or y < 1:
        return None
    return date(y, mo, d)


def typed(name, raw):
    if raw is None or raw == "":
        return None
    if name in ("row_id", "quantity"):
        return int(raw) if re.fullmatch(r"[+-]?[0-9]+", raw) else None
    if name in ("sales", "discount", "profit"):
        return float(raw) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", raw) else None
    if name in ("order_date", "ship_date"):
        return parse_date(raw)
    return raw
