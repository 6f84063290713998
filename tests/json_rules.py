"""Plain-Python statements of the frame and record rules, for brute-force checks."""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

from netpulse.schemas import BRONZE_SCHEMA, feed_name


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    """Parse strict JSON or raise ValueError (no NaN/Infinity); of repeated names the last one counts."""
    if text is None:
        raise ValueError("null")
    return json.loads(text, parse_constant=_no_constants)


def frame_outcome(frame):
    try:
        v = strict_loads(frame)
    except ValueError:
        return "not_json", None
    if not isinstance(v, list) or len(v) != 2:
        return "not_pair", None
    if not isinstance(v[1], dict):
        return "payload_not_object", None
    return None, v


def frame_key(payload):
    if "prb_id" not in payload:
        return "unknown"
    p = payload["prb_id"]
    if p is None:
        return "None"
    if isinstance(p, bool):
        return None
    if isinstance(p, (int, str)):
        return str(p)
    return None


def record_value(raw):
    """(reason, parsed) for a record value given as bytes."""
    if raw is None:
        return "not_json", None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    try:
        v = strict_loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    return None, v


def _number(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return Decimal(x) if not isinstance(x, float) else (Decimal(repr(x)) if math.isfinite(x) else None)
    if isinstance(x, str):
        try:
            d = Decimal(x.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def tolerant_value(x, kind):
    """A payload value as the raw layer converts it to a column of type ``kind``."""
    if x is None:
        return None
    if kind in ("int", "bigint"):
        d = _number(x)
        bits = 31 if kind == "int" else 63
        if d is None or abs(d) >= Decimal(10) ** 20:
            return None
        v = int(d)
        return v if -(2**bits) <= v < 2**bits else None
    if kind == "double":
        if isinstance(x, bool) or not isinstance(x, (int, float, str)):
            return None
        try:
            return float(x)
        except ValueError:
            return None
    return x if isinstance(x, str) else None


def tolerant_row(obj):
    return tuple(tolerant_value(obj.get(feed_name(f.name)), f.dataType.simpleString()) for f in BRONZE_SCHEMA.fields)


def strict_row(obj):
    out = []
    for f in BRONZE_SCHEMA.fields:
        x = obj.get(feed_name(f.name))
        t = f.dataType.simpleString()
        if x is None:
            out.append(None)
            continue
        if t in ("int", "bigint"):
            bits = 31 if t == "int" else 63
            if isinstance(x, bool) or not isinstance(x, int) or not (-(2**bits) <= x < 2**bits):
                return None
            out.append(x)
        elif t == "double":
            if isinstance(x, bool) or not isinstance(x, (int, float)):
                return None
            out.append(float(x))
        else:
            if not isinstance(x, str):
                return None
            out.append(x)
    return tuple(out)
