"""Tokenisation with a stored vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re

import numpy as np

from sluice.llm.worker import worker_cache

# Words with the white space before them; what follows the Latin letters of a word is a piece of its own. A token never
# runs from a word into the white space after it, nor from letters into ASCII marks and digits, so such pieces encode to
# the same ids alone as within their text. The characters 1C to 1F count as white space in Python only. Letters before
# other characters stay with them, as both may be composed to one; so does \u0130, whose lower case ends in a mark.
SPACE, LATIN = r"[^\S\x1c-\x1f]", r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]"
PIECES = re.compile(rf"{SPACE}*+{LATIN}++(?![^\x00-\x7f])|{SPACE}*[\S\x1c-\x1f]+|{SPACE}+")
CACHED_PIECES = 150_000
LONGEST_CACHED = 64
TEXTS_AT_ONCE = 64


class TextEncoder:
    """Encodes whole texts; the ids of pieces in use are kept from one task of the worker to the next.

    Once ``CACHED_PIECES`` are kept they become the older ones, and those not met again go when that number is next
    reached. Few texts at a time are cut into pieces, so memory does not depend on the number of texts.

    Ids are little-endian unsigned 32-bit integers, as bytes. A null text counts as empty.
    """

    def __init__(self, tokenizer_file: str):
        self.cache = f"tokenizer {tokenizer_file}"
        self.state = worker_cache(self.cache)
        if not self.state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
            from tokenizers import Tokenizer

            self.state |= {"tokenizer": Tokenizer.from_file(tokenizer_file), "recent": {}, "older": {}}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        parts = (texts[i : i + TEXTS_AT_ONCE] for i in range(0, len(texts), TEXTS_AT_ONCE))
        return [ids for part in parts for ids in self._encode_part(part)]

    def _encode_part(self, texts: list[str | None]) -> list[bytes]:
        recent, older = self.state["recent"], self.state["older"]
        split = [PIECES.findall(text) if text else [] for text in texts]
        missing = set().union(*split).difference(recent)
        again = {piece for piece in missing if piece in older}  # intersection() would go through all of older
        recent.update((piece, older[piece]) for piece in again)
        new = list(missing - again)
        recent.update(zip(new, self._encode_pieces(new)))
        encoded = [b"".join(map(recent.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONGEST_CACHED:
                del recent[piece]
        if len(recent) >= CACHED_PIECES:
            self.state |= {"recent": {}, "older": recent}
        return encoded

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; one call for all of them costs less than an encoding for each."""
        found = self.state["tokenizer"].encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces)), "right")).tolist()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]
