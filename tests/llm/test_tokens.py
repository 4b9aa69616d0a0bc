"""Token archive and packing: exact round trips, also of odd texts."""

import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import range_coder
from sluice.llm.packing import best_fit_decreasing, pack_documents
from sluice.llm.token_archive import BLOCK, decode_chunk, encode_chunk, read_archive, write_archive
from sluice.llm.tokens import TextEncoder

ODD = [(3, None), (1, ""), (2, "one  two\n\n three "), (9, "same"), (9, "same"), (None, "no id"), (5, "x\x1c!\x1c <|endoftext|> été　" * 50), (4, "long " * 5000)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 65535) | st.integers(0, 3), max_size=300), st.integers(1, 70))
def test_coded_ids_come_back(ids, block):
    ids = np.array(ids, np.uint32)
    coded = range_coder.encode_blocks(ids, block, 16)
    assert range_coder.decode_blocks(coded, len(ids), block, 16).tolist() == ids.tolist()


@pytest.mark.parametrize("block, checksum", [(64, 4086833472), (3000, 2909767099), (30_000, 2606214956)])
def test_stored_blocks_keep_their_format(block, checksum):
    i = np.arange(60_000, dtype=np.uint64)
    ids = (i * i // np.uint64(7) % np.uint64(998) * (i % np.uint64(5) != 0)).astype(np.uint32)
    assert zlib.crc32(b"".join(range_coder.encode_blocks(ids, block, 10))) == checksum


def test_older_pieces_are_looked_up_and_not_gone_through(tokenizer_file):
    class LookedUp(dict):
        def __iter__(self):
            raise AssertionError("all older pieces are gone through")

    encoder = TextEncoder(tokenizer_file)
    want = encoder.encode(["some words and more"])
    encoder.state |= {"recent": {}, "older": LookedUp(encoder.state["recent"])}
    assert encoder.encode(["some words and more"]) == want


def test_repetitive_ids_shrink_and_damage_is_found():
    ids = np.tile(np.arange(40, dtype=np.uint32) * 1000, 200)
    ranked, blocks, checksums = encode_chunk(ids)
    assert sum(map(len, blocks)) < len(ids) / 2
    blocks[1] = bytes([blocks[1][0] ^ 255]) + blocks[1][1:]
    with pytest.raises(ValueError, match="block 1"):
        decode_chunk(ranked, blocks, checksums, len(ids))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 3_000_000) | st.integers(0, 3), min_size=1, max_size=300))
def test_chunks_hold_ids_of_any_size(ids):
    ids = np.array(ids, np.uint32)
    assert decode_chunk(*encode_chunk(ids), len(ids)).tolist() == ids.tolist()


def test_archive_is_smaller_than_deflated_blocks():
    # Ids with the frequencies of words in a text, made up for the test.
    ids = np.minimum(np.random.default_rng(5).zipf(1.3, 60_000), 49_999).astype(np.uint32) * 7919 % 50_000
    ranked, blocks, _ = encode_chunk(ids)
    deflated = [zlib.compress(ids[i : i + BLOCK].astype("<u2").tobytes(), 9) for i in range(0, len(ids), BLOCK)]
    assert len(ranked) + sum(map(len, blocks)) < 0.9 * sum(map(len, deflated))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=" \n\t\x1c　ab'sé1.!<|", max_size=60))
def test_pieces_encode_as_the_whole_text(tokenizer_file, text):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(TextEncoder(tokenizer_file).encode([text])[0], "<u4").tolist() == whole


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aZéßÅİıſ1_.'=, \u0301\u0338\x1c<|", max_size=30))
def test_marks_after_letters_encode_as_in_the_whole_text(tokenizer_file, text):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(TextEncoder(tokenizer_file).encode([text])[0], "<u4").tolist() == whole


def test_many_texts_take_little_memory(tokenizer_file):
    encoder, texts = TextEncoder(tokenizer_file), ["many words " * 500] * 1024
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        encoded = encoder.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(set(encoded)) == 1 and peak < 2 * sum(map(len, encoded)) + (8 << 20)


def test_archive_holds_every_document(spark, table, tokenizer_file, tmp):
    write_archive(table(ODD), f"{tmp}/a", tokenizer_file, end_id=2)
    rows = sorted(read_archive(spark, f"{tmp}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([i for i, _ in ODD], key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    texts = dict(ODD)
    for r, expected in zip(rows, TextEncoder(tokenizer_file).encode([texts[r.doc_id] for r in rows])):
        assert bytes(r.ids) == expected + b"\x02\0\0\0"


def test_empty_archive(spark, table, tokenizer_file, tmp):
    write_archive(table([]), f"{tmp}/a", tokenizer_file, end_id=2)
    assert read_archive(spark, f"{tmp}/a").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_decreasing_against_plain_search(lengths):
    placed = best_fit_decreasing(lengths, 20)
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if not fits:
            rooms.append(20)
            fits = [len(rooms) - 1]
        rooms[min(fits, key=lambda i: rooms[i])] -= length
    used = {}
    for (sequence, offset), length in zip(placed, lengths):
        used.setdefault(sequence, []).append((offset, length))
    assert sorted(20 - sum(n for _, n in x) for x in used.values()) == sorted(rooms)
    for pieces in used.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]


def test_packed_pieces_hold_every_id_once(table, tokenizer_file):
    rows = pack_documents(table(ODD), tokenizer_file, end_id=1, length=64).collect()
    assert max(r.offset + r.length for r in rows) == 64
    long = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 4)
    assert b"".join(ids for _, ids in long) == TextEncoder(tokenizer_file).encode(["long " * 5000])[0] + b"\x01\0\0\0"
    assert sum(r.length for r in rows if r.doc_id == 3) == 1
    assert pack_documents(table([]), tokenizer_file, end_id=1).count() == 0
