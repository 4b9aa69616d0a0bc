"""Byte-level payload codecs as Spark column expressions.

Everything here compiles to built-in expressions, so it runs inside whole-stage code generation with no
Python worker. Three encodings meet on the wire and in the archives:

* **Wire body**: ASCII base64 of the payload's UTF-8 JSON. Some producers break the base64 into 76-character
  lines with CRLF, so CR and LF bytes are removed before the body is checked.
* **Packed frame**: a MessagePack ``bin`` object around the UTF-8 bytes (see ``pack_frame``).
* **Content key**: lower-case hex MD5 of the UTF-8 bytes.

Decoders come in two modes: ``"null"`` gives null for a value that cannot be decoded, ``"raise"`` stops the
job with an error naming the problem.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padded standard base64: the standard alphabet, then at most two '=' at the very end. Together with a
# length that is a multiple of four this is exactly the padded grammar.
BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"

# MessagePack bin header tags and the width of the big-endian length that follows each one.
BIN8_TAG, BIN16_TAG, BIN32_TAG = "C4", "C5", "C6"
BIN8_MAX, BIN16_MAX = 255, 65535

ERROR_MODES = ("null", "raise")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_mode(on_error: str) -> None:
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, got {on_error!r}")


def strip_line_breaks(body: str | Column) -> Column:
    """Body bytes as text with every CR and LF removed (base64 producers may wrap lines)."""
    return F.regexp_replace(as_col(body).cast("string"), "[\r\n]", "")


def is_padded_base64(text: str | Column) -> Column:
    """True when the text is padded standard base64 (the empty string included)."""
    t = as_col(text)
    return (F.length(t) % 4 == 0) & t.rlike(BASE64_PATTERN)


def utf8_text(raw: str | Column) -> Column:
    """Bytes read as UTF-8 text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(as_col(raw).cast("string"))


def decode_body(body: str | Column, on_error: str = "null") -> Column:
    """Text carried by a wire body: CR/LF removed, padded standard base64, valid UTF-8.

    An empty body gives ''. A null body gives null in both modes; an undecodable one gives null or raises.
    """
    _check_mode(on_error)
    b = as_col(body)
    stripped = strip_line_breaks(b)
    text = F.when(is_padded_base64(stripped), utf8_text(F.try_to_binary(stripped, F.lit("base64"))))
    if on_error == "raise":
        return F.when(b.isNotNull() & text.isNull(), F.raise_error(F.lit("body is not base64 of UTF-8 text"))).otherwise(text)
    return text


def body_status(body: str | Column) -> Column:
    """First failing check of a wire body before JSON: null_body, empty_body, not_base64, not_utf8, or null if it decodes."""
    b = as_col(body)
    stripped = strip_line_breaks(b)
    return (
        F.when(b.isNull(), F.lit("null_body"))
        .when(F.octet_length(b) == 0, F.lit("empty_body"))
        .when(~is_padded_base64(stripped), F.lit("not_base64"))
        .when(utf8_text(F.try_to_binary(stripped, F.lit("base64"))).isNull(), F.lit("not_utf8"))
    )


def encode_body(text: str | Column) -> Column:
    """Wire body for a text: unbroken padded base64 of its UTF-8 bytes, as ASCII bytes."""
    # Depending on a session setting, base64() breaks its output into lines.
    return F.replace(F.base64(F.encode(as_col(text), "UTF-8")), F.lit("\r\n")).cast("binary")


def utf8_length(text: str | Column) -> Column:
    """Number of UTF-8 bytes of a text."""
    return F.octet_length(F.encode(as_col(text), "UTF-8"))


def header_class(n_bytes: str | Column) -> Column:
    """Frame tag a payload of n UTF-8 bytes gets: C4 up to 255, C5 up to 65,535, C6 above."""
    n = as_col(n_bytes)
    return F.when(n <= BIN8_MAX, F.lit(BIN8_TAG)).when(n <= BIN16_MAX, F.lit(BIN16_TAG)).when(n.isNotNull(), F.lit(BIN32_TAG))


def header_bytes(n_bytes: str | Column) -> Column:
    """Header size of a frame holding n bytes: 2, 3 or 5."""
    n = as_col(n_bytes)
    return F.when(n <= BIN8_MAX, F.lit(2)).when(n <= BIN16_MAX, F.lit(3)).when(n.isNotNull(), F.lit(5))


def pack_frame(text: str | Column) -> Column:
    """MessagePack ``bin`` frame around the text's UTF-8 bytes; null stays null.

    ``C4`` and a 1-byte length for 0 to 255 bytes, ``C5`` and a 2-byte big-endian length up to 65,535,
    ``C6`` and a 4-byte big-endian length above; then the bytes unchanged.
    """
    raw = F.encode(as_col(text), "UTF-8")
    n = F.octet_length(raw)
    hex_len = F.hex(n)
    header = (
        F.when(n <= BIN8_MAX, F.concat(F.lit(BIN8_TAG), F.lpad(hex_len, 2, "0")))
        .when(n <= BIN16_MAX, F.concat(F.lit(BIN16_TAG), F.lpad(hex_len, 4, "0")))
        .otherwise(F.concat(F.lit(BIN32_TAG), F.lpad(hex_len, 8, "0")))
    )
    return F.when(raw.isNotNull(), F.concat(F.unhex(header), raw))


def _frame_fields(frame: Column) -> tuple[Column, Column, Column, Column]:
    """Parts of a frame: (known tag, header fits, declared length equals remaining bytes, payload bytes)."""
    tag = F.hex(F.substring(frame, 1, 1))
    width = F.when(tag == BIN8_TAG, F.lit(1)).when(tag == BIN16_TAG, F.lit(2)).when(tag == BIN32_TAG, F.lit(4))
    total = F.octet_length(frame)
    declared = F.conv(F.hex(F.substring(frame, F.lit(2), width)), 16, 10).cast("bigint")
    remaining = total - width - 1
    payload = F.substring(frame, width + 2, F.greatest(remaining, F.lit(0)))
    return width.isNotNull(), total >= width + 1, declared == remaining, payload


def frame_problem(frame: str | Column) -> Column:
    """Why a frame is malformed: bad_tag, length_mismatch or not_utf8; null for a good frame or null input."""
    f = as_col(frame)
    known, fits, length_ok, payload = _frame_fields(f)
    return (
        F.when(f.isNull(), F.lit(None).cast("string"))
        .when(~known | ~fits, F.lit("bad_tag"))
        .when(~length_ok, F.lit("length_mismatch"))
        .when(utf8_text(payload).isNull(), F.lit("not_utf8"))
    )


def unpack_frame(frame: str | Column, on_error: str = "null") -> Column:
    """Text inside a packed frame; a malformed frame gives null or raises. Null stays null."""
    _check_mode(on_error)
    f = as_col(frame)
    known, fits, length_ok, payload = _frame_fields(f)
    text = F.when(known & fits & length_ok, utf8_text(payload))
    if on_error == "raise":
        return F.when(f.isNotNull() & text.isNull(), F.raise_error(F.lit("malformed packed frame"))).otherwise(text)
    return text


def content_key(text: str | Column) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes; null for null."""
    return F.md5(F.encode(as_col(text), "UTF-8"))


def hex_upper(value: str | Column) -> Column:
    """Upper-case hex of a binary or of a text's UTF-8 bytes."""
    return F.hex(as_col(value))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int"))
