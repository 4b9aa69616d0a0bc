import heapq
import re
from itertools import product

from sluice.llm import conversation_repair as repair


def cheapest_edits(codes):
    """The first of the cheapest edits, by search over all of them in order of cost and letters."""
    queue = [(0, "", 0, "")]
    best = {}
    while queue:
        cost, letters, row, roles = heapq.heappop(queue)
        if row == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        # What may follow depends on the row and the last role, or that there is none.
        if best.setdefault((row, roles[-1:]), (cost, letters)) < (cost, letters):
            continue
        for role in "ua":
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(queue, (cost + 2, letters + "I", row, roles + role))
        if row == len(codes):
            continue
        code, extra = codes[row], int(codes[row].isupper())
        heapq.heappush(queue, (cost + 3, letters + "D", row + 1, roles))
        if code in "x-":
            continue
        for letter, role, more in [("K", code.lower(), 0), ("R", "u", 2), ("R", "a", 2)]:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(queue, (cost + more + extra, letters + letter, row + 1, roles + role))


def test_short_conversations_get_the_first_of_the_cheapest_edits():
    for length in range(5):
        for codes in map("".join, product("suaUAox", repeat=length)):
            assert repair.repair_codes(codes)[:2] == cheapest_edits(codes), codes


def test_pages_give_the_same_edits_as_the_whole(spark):
    # Made-up conversations: every third turn says the same, and roles follow no order.
    rows = [(c, t, "user assistant system tool".split()[(t * t + c * t // 3) % 4], f"Turn {t % 3 * t}" + "." * (t % 5 > 0)) for c in range(6) for t in range(1, 9 * c)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = [
        {r.conv_id: r for r in repair.summarise_repairs(repair.repair_conversations(table, page_turns)).collect()}
        for page_turns in (4, 1000)
    ]
    assert found[0] == found[1] and len(found[0]) == 5


def test_odd_rows(spark):
    # Made-up rows: nulls everywhere, a turn without a number, repeated rows and a column that is not ours.
    rows = [
        (1, None, "system", "Be brief."), (1, 3, "user", "Why?"), (1, 3, "user", "Why?"), (1, 7, None, "So."), (1, 8, "assistant", None),
        (None, 1, "user", "A" * 100_000), (2, 1, "user", " \t"),
    ]
    table = spark.createDataFrame([(*r, 5) for r in rows], "conv_id bigint, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in repair.summarise_repairs(repair.repair_conversations(table)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].truncated, found[1].illegal) == (3, 1, 1, 0, 3)
    assert (found[1].audit, found[1].cost) == ("KKDRD", 8)
    assert (found[None].audit, found[None].truncated, found[2].audit) == ("D", 1, "D")
    assert repair.summarise_repairs(repair.repair_conversations(table.where("false"))).count() == 0
