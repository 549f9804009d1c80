"""A plain-Python model of request decoding and validation, used as the brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import re

RFC3339 = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
TEXT = ("event_id", "user_id", "movie_id", "event_type", "device_type", "session_id")
VIEWS = {"VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED"}
TYPES = VIEWS | {"LIKED", "SEARCHED"}
DEVICES = {"MOBILE", "DESKTOP", "TV", "TABLET"}
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ZERO_US = -62135596800000000


class Invalid(Exception):
    pass


def _no_constants(name):
    raise Invalid(name)


def parse_instant_us(text: str):
    """RFC 3339 text to epoch microseconds (digits past microseconds dropped), or None."""
    m = RFC3339.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    offset = 0
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        offset = sign * (hh * 3600 + mm * 60)
    delta = base - EPOCH
    return (delta.days * 86400 + delta.seconds - offset) * 1_000_000 + micros


def decode(body: str):
    """Decoded fields, or raise Invalid."""
    text = body.lstrip(" \t\n\r")
    if not text:
        raise Invalid("empty")
    try:
        obj = json.loads(text, object_pairs_hook=dict, parse_constant=_no_constants)
    except (ValueError, Invalid):
        raise Invalid("malformed")
    if not isinstance(obj, dict):
        raise Invalid("not an object")
    out = {}
    for k in TEXT:
        v = obj.get(k)
        if v is not None and not isinstance(v, str):
            raise Invalid(k)
        out[k] = v
    p = obj.get("progress_seconds")
    if p is not None and (type(p) is not int or not -(2 ** 63) <= p < 2 ** 63):
        raise Invalid("progress")
    out["progress_seconds"] = p
    t = obj.get("timestamp")
    if t is not None:
        if not isinstance(t, str):
            raise Invalid("timestamp type")
        us = parse_instant_us(t)
        if us is None:
            raise Invalid("timestamp text")
        out["timestamp_us"] = us
    else:
        out["timestamp_us"] = None
    return out


def empty(v) -> bool:
    return v is None or v == ""


def outcome(body: str, received_us: int):
    """(error, fields) for one request, fields filled with defaults."""
    try:
        f = decode(body)
    except Invalid:
        return "invalid JSON", None
    if f["timestamp_us"] is None or f["timestamp_us"] == ZERO_US:
        f["timestamp_us"] = received_us
    et, p = f["event_type"], f["progress_seconds"]
    if empty(f["user_id"]):
        return "user_id required", f
    if f["device_type"] not in DEVICES:
        return "invalid device_type", f
    if et in VIEWS and (empty(f["movie_id"]) or empty(f["session_id"]) or p is None):
        return "movie_id, session_id, progress_seconds required for view events", f
    if et in VIEWS and p < 0:
        return "progress_seconds must be non-negative", f
    if et == "LIKED" and empty(f["movie_id"]):
        return "movie_id required for LIKED event", f
    if et not in TYPES:
        return "invalid event_type", f
    if f["timestamp_us"] <= 0 or (p is not None and not -(2 ** 31) <= p < 2 ** 31):
        return "invalid event", f
    return None, f


def wire_event(f):
    """The normalised wire event of valid fields."""
    progress = 0 if f["event_type"] == "LIKED" else (f["progress_seconds"] or 0)
    return {
        "user_id": f["user_id"], "movie_id": f["movie_id"] or "", "event_type": f["event_type"],
        "timestamp_ms": f["timestamp_us"] // 1000, "device_type": f["device_type"],
        "session_id": f["session_id"] or "", "progress_seconds": progress,
    }
