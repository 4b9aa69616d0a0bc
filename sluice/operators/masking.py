"""Personal data in JSON payloads replaced by stable pseudonyms, with every other character left as it is."""

from __future__ import annotations

import hashlib
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.jsonfn import is_json

PERSONAL_FIELDS = ("name", "email", "phone", "street")
STRING = r'"(?:[^"\\]++|\\.)*+"'
# A string, and if it is a key, also what follows up to the end of a string value. Read from the left, valid JSON
# text has no other quotation marks, so matches never begin inside a string.
KEY_AND_VALUE = re.compile(rf"({STRING})(?:([ \t\n\r]*:[ \t\n\r]*)({STRING})?)?")


def masked_text(text: str, secret: str, fields: frozenset[str]) -> str:
    """Valid JSON ``text`` with the string values of ``fields`` replaced, at any depth."""

    def mask(found: re.Match) -> str:
        key, colon, value = found.groups()
        if value is None or json.loads(key, strict=False) not in fields:
            return found[0]
        said = secret + json.loads(value, strict=False)
        return f'{key}{colon}"{hashlib.sha256(said.encode("utf-8", "surrogatepass")).hexdigest()}"'

    return KEY_AND_VALUE.sub(mask, text)


def mask_personal_data(text: str | Column, secret: str, fields: tuple[str, ...] = PERSONAL_FIELDS) -> Column:
    """JSON text in which each string value of ``fields`` is the SHA-256 of ``secret`` and the string, as hex.

    Escaped and raw spellings of a string get one pseudonym. Text that is not one JSON value gives null, as it
    might hold anything.
    """

    @F.pandas_udf(T.StringType())
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: None if x is None else masked_text(x, secret, frozenset(fields)))

    column = F.col(text) if isinstance(text, str) else text
    return mask(F.when(is_json(column), column))
