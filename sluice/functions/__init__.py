"""Column expressions shared by all jobs."""

from sluice.functions.codec import (
    body_status,
    content_key,
    decode_body,
    encode_body,
    frame_problem,
    header_bytes,
    header_class,
    hex_upper,
    is_padded_base64,
    pack_frame,
    strip_line_breaks,
    unpack_frame,
    utc_day,
    utf8_length,
    utf8_text,
)
from sluice.functions.compress import deflate_text, inflate_text
from sluice.functions.jsonfn import is_json, json_type, json_value

__all__ = [
    "body_status",
    "content_key",
    "decode_body",
    "deflate_text",
    "encode_body",
    "frame_problem",
    "header_bytes",
    "header_class",
    "hex_upper",
    "inflate_text",
    "is_json",
    "is_padded_base64",
    "json_type",
    "json_value",
    "pack_frame",
    "strip_line_breaks",
    "unpack_frame",
    "utc_day",
    "utf8_length",
    "utf8_text",
]
