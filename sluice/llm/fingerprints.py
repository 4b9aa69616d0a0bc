"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every prefix of a text, a polynomial hash modulo a prime. From two such arrays any two
spans compare in constant time, and a binary search finds how far two texts run alike. A fingerprint stores the
hash of the whole text and the hashes of all spans between cuts whose places depend on the nearby letters only. Two
texts are thus cut alike wherever they are alike, and their fingerprints alone tell how much of them is the same.
"""

from __future__ import annotations

import base64
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
STRETCH = 1 << 14
# A cut is where the hash of the last WINDOW code points is the largest within REACH places on either side, so spans
# are about twice REACH long. Where a text repeats itself there may be none; a span ends after LONGEST at the latest,
# a prime, so that the spans of such a text begin at every place of what it repeats.
WINDOW, REACH, LONGEST = 8, 16, 251
MIX = 0x9E3779B1


def _powers(base: int) -> np.ndarray:
    powers = np.ones(STRETCH, np.uint64)
    for i in range(STRETCH.bit_length() - 1):
        powers[1 << i : 2 << i] = powers[: 1 << i] * np.uint64(pow(base, 1 << i, PRIME)) % np.uint64(PRIME)
    return powers


class PrefixHashes:
    """``values[i]`` is the sum of (code point + 1) * base ** position over the first ``i`` positions."""

    powers: dict[int, np.ndarray] = {}

    def __init__(self, text: str, base: int = BASES[0]):
        if base not in self.powers:
            self.powers[base] = _powers(base)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.base, self.length, self.codes = base, len(codes), codes
        self.values = np.zeros(len(codes) + 1, np.uint64)
        total, prime = 0, np.uint64(PRIME)
        for begin in range(0, len(codes), STRETCH):
            part = codes[begin : begin + STRETCH]
            sums = np.cumsum(part * self.powers[base][: len(part)] % prime) % prime
            if begin:
                sums = (sums * np.uint64(pow(base, begin, PRIME)) + np.uint64(total)) % prime
            self.values[begin + 1 : begin + 1 + len(part)] = sums
            total = int(sums[-1])

    def same_span(self, begin: int, other: PrefixHashes, other_begin: int, length: int) -> bool:
        """Whether both texts hold the same ``length`` code points from the given positions on."""
        return _same(
            self.base,
            (int(self.values[begin]), int(self.values[begin + length]), begin),
            (int(other.values[other_begin]), int(other.values[other_begin + length]), other_begin),
        )

    def span_hashes(self, cuts: np.ndarray) -> np.ndarray:
        """The hash of each span between neighbouring ``cuts``, the same wherever in a text the span stands."""
        back, prime = pow(self.base, -1, PRIME), np.uint64(PRIME)
        if back not in self.powers:
            self.powers[back] = _powers(back)
        begin, values = cuts[:-1], self.values[cuts]
        stretches = np.array([pow(back, i, PRIME) for i in range(0, self.length + 1, STRETCH)], np.uint64)
        shift = self.powers[back][begin % STRETCH] * stretches[begin // STRETCH] % prime
        return (values[1:] + prime - values[:-1]) % prime * shift % prime

    def common_extension(self, begin: int, other: PrefixHashes, other_begin: int) -> int:
        """How many code points are the same from the given positions on."""
        most = min(self.length - begin, other.length - other_begin)
        return _last_true(most, lambda n: self.same_span(begin, other, other_begin, n))


def _same(base: int, a: tuple[int, int, int], b: tuple[int, int, int]) -> bool:
    """Whether two spans, given as (hash before, hash at the end, position), are equal in hash."""
    return (a[1] - a[0]) * pow(base, b[2], PRIME) % PRIME == (b[1] - b[0]) * pow(base, a[2], PRIME) % PRIME


def _last_true(most: int, holds) -> int:
    """The largest n up to ``most`` for which ``holds(n)``, which is true up to some n and false after it."""
    low = 0
    while low < most:
        middle = (low + most + 1) // 2
        if holds(middle):
            low = middle
        else:
            most = middle - 1
    return low


def _cuts(codes: np.ndarray) -> np.ndarray:
    """Where the spans of a text begin and end, from 0 to its length."""
    n = len(codes)
    cuts = np.zeros(1, np.int64)
    if n > WINDOW:
        window, width, factor = codes.astype(np.uint32), 1, MIX
        while width < WINDOW:
            window = window[:-width] * np.uint32(factor) + window[width:]
            width, factor = 2 * width, factor * factor % (1 << 32)
        window = (window ^ window >> np.uint32(15)) * np.uint32(MIX)
        # The largest hash of the REACH places from each one on, with zeros on either side of the text.
        most, width = np.zeros(len(window) + 2 * REACH, np.uint32), 1
        most[REACH:-REACH] = window
        while width < REACH:
            most = np.maximum(most[:-width], most[width:])
            width *= 2
        here = (window > most[: len(window)]) & (window >= most[REACH + 1 : REACH + 1 + len(window)])
        cuts = np.concatenate([cuts, np.flatnonzero(here) + WINDOW])
    if cuts[-1] < n:
        cuts = np.append(cuts, n)
    sizes = cuts[1:] - cuts[:-1]
    if sizes.max(initial=0) > LONGEST:
        parts = -(-sizes // LONGEST)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        cuts = np.append(np.repeat(cuts[:-1], parts) + LONGEST * within, n)
    return cuts


def fingerprint_text(text: str | None) -> str:
    """``length-whole-spans``, the first two in hexadecimal; a null text counts as empty.

    ``spans`` is the base64 text of a four-byte hash for each span, followed by one byte for the length of each.
    """
    hashes = PrefixHashes(text or "")
    cuts = _cuts(hashes.codes)
    whole = (int(hashes.values[-1]) << 32) | int(PrefixHashes(text or "", BASES[1]).values[-1])
    spans = hashes.span_hashes(cuts).astype("<u4").tobytes() + np.diff(cuts).astype(np.uint8).tobytes()
    return f"{hashes.length:x}-{whole:016x}-{base64.b64encode(spans).decode()}"


def _spans(fingerprint: str) -> tuple[int, Counter[int]]:
    """The length of the text, and how often it has each span; a span's last eight bits are its length."""
    length, _, spans = fingerprint.split("-")
    data = base64.b64decode(spans)
    n = len(data) // 5
    keys = np.frombuffer(data, "<u4", n).astype(np.int64) << 8 | np.frombuffer(data, np.uint8, n, 4 * n)
    return int(length, 16), Counter(keys.tolist())


def compare_fingerprints(a: str, b: str) -> float:
    """The share of the longer text that lies in spans which both texts have, wherever they stand, from 0 to 1.

    Texts with the same fingerprint give 1, also two empty ones. Around each difference the rest of its span, some
    tens of code points, counts as different too.
    """
    if a == b:
        return 1.0
    (n, spans), (m, others) = _spans(a), _spans(b)
    return sum(min(spans[key], others[key]) * (key & 255) for key in spans.keys() & others.keys()) / max(n, m)


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column. Equal texts have equal fingerprints; null counts as empty."""
    return texts.map(fingerprint_text)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How much two fingerprints' texts have in common, from 0 to 1; null if either is null."""
    return pd.Series([None if x is None or y is None else compare_fingerprints(x, y) for x, y in zip(a, b)], dtype="float64")
