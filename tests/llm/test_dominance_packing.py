import random
from functools import lru_cache

import numpy as np
import pytest

from sluice.llm import dominance_packing as packing


def fewest_sequences(lengths, capacity):
    """The least number of sequences, by search over all fillings around the longest piece."""

    @lru_cache(None)
    def least(left):
        if not left:
            return 0

        def fillings(i, room, rest):
            yield rest
            for j in range(i, len(rest)):
                if rest[j] <= room and (j == i or rest[j] != rest[j - 1]):
                    yield from fillings(j, room - rest[j], rest[:j] + rest[j + 1 :])

        return 1 + min(map(least, set(fillings(0, capacity - left[0], left[1:]))))

    return least(tuple(sorted(lengths, reverse=True)))


def counts_of(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def test_fixed_sequences_never_cost_one():
    chance = random.Random(3)
    fixed_pieces = 0
    for _ in range(300):
        capacity = chance.choice([10, 15, 24])
        lengths = [chance.randint(chance.choice([1, 3, 5]), capacity) for _ in range(chance.randint(1, 9))]
        left = counts_of(lengths, capacity)
        fixed = sum(times for _, times in packing.fixed_fillings(left))
        fixed_pieces += len(lengths) - left.sum()
        rest = np.repeat(np.arange(capacity + 1), left).tolist()
        assert fixed + fewest_sequences(rest, capacity) == fewest_sequences(lengths, capacity)
    assert fixed_pieces > 300


def test_best_fit_by_counts_is_best_fit_piece_by_piece():
    chance = random.Random(4)
    for _ in range(200):
        lengths = sorted((chance.randint(1, 20) for _ in range(chance.randint(1, 60))), reverse=True)
        rooms = []
        for length in lengths:
            fitting = [room for room in rooms if room >= length]
            room = min(fitting, default=20)
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
        found = packing.best_fit_fillings(counts_of(lengths, 20))
        left = sorted(20 - sum(n * c for n, c in content) for content, times in found for _ in range(times))
        assert left == sorted(rooms)


def test_pieces_lie_without_gaps_in_few_sequences(spark):
    chance = random.Random(6)
    rows = [(i, chance.choice([100, 33, 12, chance.randint(1, 100)]), "x") for i in range(3000)]
    table = spark.createDataFrame(rows, "id int, length bigint, offset string").repartition(7)
    found = packing.pack_pieces(table, 100).collect()
    assert sorted((r.id, r.length) for r in found) == [r[:2] for r in rows]
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 100
    assert len(sequences) <= 1.01 * sum(r[1] for r in rows) / 100
    assert packing.pack_pieces(table.where("false"), 100).count() == 0


def test_too_long_pieces_are_refused(spark):
    with pytest.raises(Exception, match="longer than 100"):
        packing.pack_pieces(spark.range(200, 201).withColumnRenamed("id", "length"), 100)


def test_token_pieces_are_the_whole_texts(table, tokenizer_file):
    from tokenizers import Tokenizer

    texts = {1: None, 2: "", 3: "The end. " * 40, 4: "Ein  Wort\n", 5: "Ein  Wort\n"}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    found = {}
    for r in sorted(packing.token_pieces(table(texts.items()), tokenizer_file, 0, 50).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 50 * r.piece == len(found.get(r.doc_id, [])) and r.length == len(r.ids) // 4 <= 50
        found[r.doc_id] = found.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in texts.items()}
