"""Lossless coding of token ids by adaptive context mixing and a range coder.

A stream of ids is cut into blocks that are coded independently: each starts from a fresh model. For every id
the model guesses one value, from what followed the last two ids earlier in the block (order 2) or else the last
id (order 1). Three estimates say how likely the guess is right: by the record of the order-2 and of the order-1
guess in their context, and by how often guesses have held lately whatever the context (order 0). A logistic
mixer, whose weights adapt too, joins the three into the probability with which the range coder codes "right" or
"wrong". After a wrong guess the id follows by its order-0 distribution: an adaptive frequency for its magnitude
class, then the bits below it.

All blocks of a stream advance in step, one id at a time, as lanes of numpy arrays. Only integer arithmetic is
used, so that every machine decodes what any other has coded.
"""

from __future__ import annotations

import math

import numpy as np

CONTEXT_BITS = 10
WORD = np.uint64(16)
WINDOW_MASK = np.uint64((1 << 48) - 1)
LOW_MASK = np.uint64((1 << 32) - 1)
SMALLEST_RANGE = np.uint64(1 << 32)
# Probabilities have 12 bits. Their logits, in 1/256, and the inverse table.
LOGIT = np.array([round(256 * math.log((p + 0.5) / (4095.5 - p))) for p in range(4096)], dtype=np.int32)
LOGIT_LIMIT = 2047
CHANCE = np.array(
    [min(4032, max(64, round(4096 / (1 + math.exp(-x / 256))))) for x in range(-LOGIT_LIMIT, LOGIT_LIMIT + 1)], dtype=np.int32
)
FREQUENCY_LIMIT = 1 << 14


def running_totals(frequencies: np.ndarray) -> np.ndarray:
    """Sums along the first axis. ``cumsum`` gives the same, but goes through each column alone."""
    totals = frequencies.copy()
    for before, row in zip(totals, totals[1:]):
        row += before
    return totals


class Encoder:
    """Range coder for several lanes: 48-bit windows that give out 16-bit words."""

    def __init__(self, lanes: int, symbols: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, WINDOW_MASK, np.uint64)
        self.words = np.zeros((lanes, 3 * symbols + 8), np.uint32)
        self.used = np.ones(lanes, np.int64)  # word 0 stays zero, so that a carry always has a place to go

    def settle(self):
        """Give out the leading words of the lanes whose range is short; due after each call that narrows the ranges.

        A word may hold a carry for the one before it, which ``finish`` passes on.
        """
        short = np.flatnonzero(self.range < SMALLEST_RANGE)
        if len(short):
            low = self.low[short]
            self.words[short, self.used[short]] = low >> np.uint64(32)
            self.used[short] += 1
            self.low[short] = (low & LOW_MASK) << WORD
            self.range[short] <<= WORD

    def flag(self, chance, truth):
        part = (self.range >> np.uint64(12)) * chance.astype(np.uint64)
        self.low += np.where(truth, np.uint64(0), part)
        self.range = np.where(truth, part, self.range - part)
        self.settle()
        return truth

    def symbol(self, at, frequencies, values):
        upper = running_totals(frequencies)
        size = frequencies[values, at].astype(np.uint64)
        unit = self.range[at] // upper[-1].take(at).astype(np.uint64)
        self.low[at] += unit * (upper[values, at].astype(np.uint64) - size)
        self.range[at] = unit * size
        self.settle()
        return values

    def bits(self, at, count, values):
        unit = self.range[at] >> count
        self.low[at] += unit * values.astype(np.uint64)
        self.range[at] = unit
        self.settle()
        return values

    def finish(self) -> list[bytes]:
        for _ in range(3):
            lane = np.arange(len(self.low))
            self.words[lane, self.used] = self.low >> np.uint64(32)
            self.used += 1
            self.low = (self.low & LOW_MASK) << WORD
        words = self.words[:, : self.used.max()]
        while (over := np.argwhere(words >> 16)).size:
            words[over[:, 0], over[:, 1]] &= 0xFFFF
            np.add.at(words, (over[:, 0], over[:, 1] - 1), 1)
        return [words[i, 1:n].astype("<u2").tobytes() for i, n in enumerate(self.used)]


class Decoder:
    """The inverse of ``Encoder``, with the same calls; values given to them are ignored."""

    def __init__(self, payloads: list[bytes], symbols: int):
        lanes = len(payloads)
        self.words = np.zeros((lanes, 3 * symbols + 8), np.uint16)
        for i, payload in enumerate(payloads):
            self.words[i, : len(payload) // 2] = np.frombuffer(payload, "<u2")
        first = self.words[:, :3].astype(np.uint64)
        self.ahead = (first[:, 0] << np.uint64(32)) | (first[:, 1] << WORD) | first[:, 2]
        self.range = np.full(lanes, WINDOW_MASK, np.uint64)
        self.used = np.full(lanes, 3, np.int64)

    def settle(self):
        short = np.flatnonzero(self.range < SMALLEST_RANGE)
        if len(short):
            self.ahead[short] = (self.ahead[short] << WORD) | self.words[short, self.used[short]]
            self.used[short] += 1
            self.range[short] <<= WORD

    def flag(self, chance, _):
        part = (self.range >> np.uint64(12)) * chance.astype(np.uint64)
        truth = self.ahead < part
        self.ahead -= np.where(truth, np.uint64(0), part)
        self.range = np.where(truth, part, self.range - part)
        self.settle()
        return truth

    def symbol(self, at, frequencies, _):
        upper = running_totals(frequencies)
        ahead, total = self.ahead[at], upper[-1].take(at)
        unit = self.range[at] // total.astype(np.uint64)
        target = np.zeros(upper.shape[1], np.int32)
        target[at] = np.minimum((ahead // unit).astype(np.int64), total - 1)
        values = (upper <= target).view(np.uint8).sum(axis=0, dtype=np.uint8).take(at)
        size = frequencies[values, at].astype(np.uint64)
        self.ahead[at] = ahead - unit * (upper[values, at].astype(np.uint64) - size)
        self.range[at] = unit * size
        self.settle()
        return values

    def bits(self, at, count, _):
        unit = self.range[at] >> count
        ahead = self.ahead[at]
        values = np.minimum(ahead // unit, (np.uint64(1) << count) - np.uint64(1))
        self.ahead[at] = ahead - unit * values
        self.range[at] = unit
        self.settle()
        return values.astype(np.int32)


class _Magnitudes:
    """Classes of ids: their bit length and the bit after the leading one; the rest follows as plain bits."""

    def __init__(self, id_bits: int):
        self.classes = 2 * id_bits + 1
        values = np.arange(1 << id_bits, dtype=np.int32)
        length = np.frexp(values.astype(np.float64))[1]
        below = np.maximum(length - 2, 0)
        self.of = np.where(values < 2, values, 2 * length - 2 + ((values >> below) & 1)).astype(np.int32)
        code = np.arange(self.classes, dtype=np.int32)
        length = (code + 2) // 2
        self.rest = np.where(code < 2, 0, np.maximum(length - 2, 0)).astype(np.uint64)
        self.base = np.where(code < 2, code, (2 + (code & 1)) << self.rest.astype(np.int32)).astype(np.int32)


def magnitude_classes(count: int) -> list[tuple[int, int]]:
    """The classes of the numbers below ``count``, as (first, end): runs of numbers with one leading pair of bits."""
    firsts = [0, 1] + [start << bit for bit in range(count.bit_length()) for start in (2, 3)]
    return [(first, min(end, count)) for first, end in zip(firsts, firsts[1:] + [count]) if first < count]


def _run(coder, ids: np.ndarray, id_bits: int) -> None:
    """Drive ``coder`` over all lanes; ``ids`` (place, lane) is read when coding and filled when decoding."""
    lanes = ids.shape[1]
    magnitudes = _Magnitudes(id_bits)
    slots = 1 << CONTEXT_BITS
    # What each order keeps follows that of the one below it; an order has a row in the arrays of a step.
    first_slot = np.arange(2 * lanes, dtype=np.int64).reshape(2, lanes) * slots
    first_kept = np.arange(3 * lanes, dtype=np.int64).reshape(3, lanes) * 16
    # By context: 8 x guess + record (0 to 7, how well the guess has held); for order 1 and order 2.
    memory = np.zeros(2 * lanes * slots, np.int32)
    held = np.full(3 * lanes * 16, 2048, np.int32)
    kept = np.empty((3, lanes), np.int32)
    weight = np.full((3, lanes), 96, np.int32)
    recent = np.zeros(lanes, np.int32)
    # Classes run along the first axis, so that sums over them go through all lanes at once.
    frequency = np.ones((magnitudes.classes, lanes), np.int32)
    total = np.full(lanes, magnitudes.classes, np.int32)
    before = older = np.zeros(lanes, np.int32)
    for actual in ids:
        mixed_up = before * 40503
        slot = first_slot + (np.stack([mixed_up >> 4, mixed_up ^ older * 30011 ^ older >> 3]) & slots - 1)
        found = memory.take(slot)
        guess, record = found >> 3, found & 7
        guessed = np.where(record[1] > 0, guess[1], guess[0])
        kept[0] = recent
        kept[1:] = 2 * record + (guess[0] == guessed)
        place = first_kept + kept
        estimate = held.take(place)
        logits = LOGIT.take(estimate)
        mixed = np.add.reduce(weight * logits, axis=0, dtype=np.int32) >> 8
        chance = CHANCE.take(np.minimum(np.maximum(mixed, -LOGIT_LIMIT), LOGIT_LIMIT) + LOGIT_LIMIT)
        right = coder.flag(chance, actual == guessed)
        outcome = right * np.int32(4095)
        held[place] = estimate + ((outcome - estimate) >> 4)
        weight = np.minimum(np.maximum(weight + (logits * (outcome - chance) >> 15), -1024), 1024)
        recent = (recent * 2 + right) & 15
        value = np.where(right, guessed, actual)
        wrong = np.flatnonzero(~right)
        if len(wrong):
            missed = actual[wrong]
            code = coder.symbol(wrong, frequency, magnitudes.of[missed])
            value[wrong] = magnitudes.base[code] + coder.bits(wrong, magnitudes.rest[code], missed - magnitudes.base[code])
            frequency[code, wrong] += 24
            total[wrong] += 24
            full = np.flatnonzero(total > FREQUENCY_LIMIT)
            if len(full):
                frequency[:, full] = (frequency[:, full] + 1) >> 1
                total[full] = frequency[:, full].sum(axis=0)
        actual[:] = value
        memory[slot] = np.where(guess == value, found + (record < 7), np.where(record > 1, found - record + (record >> 1), value * 8 + 1))
        before, older = value, before


def encode_blocks(ids: np.ndarray, block: int, id_bits: int) -> list[bytes]:
    """Code ``ids`` (each below ``2 ** id_bits``, 20 bits at most) as independent blocks of ``block`` ids.

    A last block that is not full is filled up with zeros, which cost next to nothing.
    """
    if not len(ids):
        return []
    if int(ids.max()) >> id_bits:
        raise ValueError(f"an id needs more than {id_bits} bits")
    count, size = -(-len(ids) // block), min(block, len(ids))
    lanes = np.zeros(count * size, np.int32)
    lanes[: len(ids)] = ids
    coder = Encoder(count, size)
    _run(coder, lanes.reshape(count, size).T.copy(), id_bits)
    return coder.finish()


def decode_blocks(payloads: list[bytes], total: int, block: int, id_bits: int) -> np.ndarray:
    """The ids that ``encode_blocks`` has coded; ``total`` is their number."""
    if not payloads:
        return np.zeros(0, np.uint32)
    size = min(block, total)
    ids = np.zeros((size, len(payloads)), np.int32)
    _run(Decoder(payloads, size), ids, id_bits)
    return ids.T.reshape(-1)[:total].astype(np.uint32)
