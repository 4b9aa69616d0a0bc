"""Plain-Python statements of what several jobs return, used as independent checks on small tables."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib

B64 = re.compile(rb"[A-Za-z0-9+/]*={0,2}")


def decode(body):
    if body is None:
        return None
    s = bytes(body).replace(b"\r", b"").replace(b"\n", b"")
    if len(s) % 4 or not B64.fullmatch(s):
        return None
    try:
        return base64.b64decode(s, validate=True).decode("utf-8")
    except (ValueError, UnicodeDecodeError):
        return None


def _reject(name):
    raise ValueError(name)


def loads(text):
    """Parsed JSON value, or a marker object when the text is not exactly one JSON value."""
    try:
        return json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return INVALID


INVALID = object()


def status(body):
    if body is None:
        return "null_body"
    if len(body) == 0:
        return "empty_body"
    s = bytes(body).replace(b"\r", b"").replace(b"\n", b"")
    if len(s) % 4 or not B64.fullmatch(s):
        return "not_base64"
    t = decode(body)
    if t is None:
        return "not_utf8"
    return "ok" if loads(t) is not INVALID else "not_json"


def unpack(frame):
    """(text or None, problem or None) of a packed frame."""
    if frame is None:
        return None, None
    f = bytes(frame)
    widths = {0xC4: 1, 0xC5: 2, 0xC6: 4}
    if not f or f[0] not in widths or len(f) < 1 + widths[f[0]]:
        return None, "bad_tag"
    w = widths[f[0]]
    n = int.from_bytes(f[1 : 1 + w], "big")
    body = f[1 + w :]
    if n != len(body):
        return None, "length_mismatch"
    try:
        return body.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "not_utf8"


def inflate(b64):
    if b64 is None or len(b64) % 4 or not B64.fullmatch(b64.encode("ascii", "replace")):
        return None
    try:
        raw = base64.b64decode(b64, validate=True)
        d = zlib.decompressobj()
        out = d.decompress(raw)
        if not d.eof or d.unused_data:
            return None
        return out.decode("utf-8")
    except (ValueError, zlib.error, UnicodeDecodeError):
        return None


def md5(text):
    return None if text is None else hashlib.md5(text.encode("utf-8")).hexdigest()


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


def records(value):
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list):
        return value
    return []


def next_fit(sizes, cap):
    out, batch, fill = [], 0, 0
    for s in sizes:
        if fill + s > cap:
            batch, fill = batch + 1, 0
        fill += s
        out.append(batch)
    return out
