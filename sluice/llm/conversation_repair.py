"""Repair of the role order in conversations by the cheapest edits.

A sound conversation is empty, or user and assistant take turns, the assistant last, with one system turn in front
at most. Rows are kept (K), given the role that is due (R), deleted (D), or an empty turn with the role that is due
is inserted (I). Of the cheapest ways the one whose letters come first in ASCII order is taken.

The way is found by Hirschberg's divide and conquer. What a conversation may go on with depends on four states only,
so a vector of four costs from the front and one from the back meet in the middle; the cheapest crossing splits the
conversation into two halves that are solved alone, and memory stays linear in its length. Long conversations
are cut into pages of turn numbers. A page counts as one step between states there: first crossings between pages are
found, then each page is repaired by itself, so no task holds a whole long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from sluice.operators.broadcast import broadcast_if_small
from sluice.session import run_folder

PAGE_TURNS = 256
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 60
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Cost and letters of what must be inserted after the last row.
CLOSING = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
WHITE = " \t\n\x0b\f\r"
LEGAL = {"su", "ua", "au"}

REPAIR = StructType().add("cost", LongType()).add("audit", StringType()).add(
    "turns", ArrayType(StructType().add("row", IntegerType()).add("state", IntegerType()))
)

# For each state before: the states after, each with the cost and something that orders equally cheap ways.
Step = tuple[dict[int, tuple[int, object]], ...]


def row_step(code: str) -> Step:
    """What one row allows. ``code`` is the initial of its role, upper case if truncated; x and - must be deleted."""
    extra = TRUNCATED if code.isupper() else 0
    step = []
    for before in STATES:
        ways: dict[int, tuple[int, str]] = {}
        state = before
        for inserted in range(3):
            found = [(state, DELETE, "D")]
            if code not in "x-":
                found.append((DUE[state], REROLE + extra, "R"))
                if state in (kept := KEPT.get(code.lower(), {})):
                    found.append((kept[state], extra, "K"))
            for after, cost, letter in found:
                way = (cost + inserted * INSERT, "I" * inserted + letter)
                ways[after] = min(ways.get(after, way), way)
            state = DUE[state]
        step.append(ways)
    return tuple(step)


STEPS = {code: row_step(code) for code in "suaoSUAOx-"}


def from_front(steps: list[Step], begin: int, end: int, state: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state after ``steps[begin:end]``, and the rank of its first cheapest way among them.

    Ways to different states never begin with one another, as each ends by using up a row. So ranks tell which
    way stays first whatever follows.
    """
    vector = {state: (0, 0)}
    for step in steps[begin:end]:
        best: dict[int, tuple] = {}
        for before, (cost, rank) in vector.items():
            for after, (more, order) in step[before].items():
                way = (cost + more, rank, order)
                if after not in best or way < best[after]:
                    best[after] = way
        ranked = sorted(best, key=lambda after: best[after][1:])
        vector = {after: (best[after][0], rank) for rank, after in enumerate(ranked)}
    return vector


def from_back(steps: list[Step], begin: int, end: int, costs: dict[int, int]) -> dict[int, int]:
    """Cost of the rest from each state before ``steps[begin:end]``, given that of each state after them."""
    for step in reversed(steps[begin:end]):
        costs = {
            before: min((more + costs.get(after, NEVER) for after, (more, _) in step[before].items()), default=NEVER)
            for before in STATES
        }
    return costs


def cheapest_states(steps: list[Step], state: int, costs: dict[int, int]) -> list[int]:
    """The state after each step on the first cheapest way from ``state``; ``costs`` are those of ending in each."""
    states = [state] * (len(steps) + 1)
    parts = [(0, len(steps), costs)]
    while parts:
        begin, end, costs = parts.pop()
        if begin == end:
            continue
        middle = max(begin + 1, (begin + end) // 2)
        front = from_front(steps, begin, middle, states[begin])
        back = from_back(steps, middle, end, costs)
        states[middle] = min(front, key=lambda s: (front[s][0] + back.get(s, NEVER), front[s][1]))
        # The left half comes off the stack first, though each half has all it needs.
        if middle < end:
            parts.append((middle, end, costs))
        if middle - begin > 1:
            parts.append((begin, middle, {states[middle]: 0}))
    return states[1:]


def repair_codes(codes: str, state: int = START, last: int | None = None) -> tuple[int, str, tuple[tuple[int, int], ...]]:
    """Cost, letters and remaining turns of a repaired page that is entered in ``state`` and left in state ``last``.

    Without ``last`` the conversation ends there. A remaining turn is the row it comes from and the new role, as a
    state; either is -1 if there is none. Codes ``-`` are further copies of the row before and count as no row.
    """
    steps = [STEPS[code] for code in codes]
    ends = {s: CLOSING[s][0] for s in STATES} if last is None else {last: 0}
    total, letters, turns, row = 0, [], [], -1
    for code, step, after in zip(codes, steps, cheapest_states(steps, state, ends)):
        cost, word = step[state][after]
        total += cost
        letters.append(word)
        row += code != "-"
        for letter in word:
            if letter == "K":
                state = KEPT[code.lower()][state]
                turns.append((row, -1))
            elif letter != "D":
                state = DUE[state]
                turns.append((row if letter == "R" else -1, state))
    if last is None:
        cost, word = CLOSING[state]
        total += cost
        letters.append(word)
        for _ in word:
            state = DUE[state]
            turns.append((-1, state))
    return total, "".join(letters), tuple(turns)


@F.pandas_udf(ArrayType(IntegerType()))
def page_step(codes: pd.Series) -> pd.Series:
    """A page as one step: cost and rank of the first cheapest way between each two states, -1 where there is none."""

    def step(page: str) -> list[int]:
        steps = [STEPS[code] for code in page]
        fronts = [from_front(steps, 0, len(steps), state) for state in STATES]
        return [x for front in fronts for after in STATES for x in front.get(after, (-1, -1))]

    return codes.map(step)


@F.pandas_udf(ArrayType(StructType().add("entered", IntegerType()).add("left", IntegerType())))
def page_crossings(pages: pd.Series) -> pd.Series:
    """The states in which each page of a conversation is entered and left; the last is left open."""

    def crossings(flat: list) -> list[dict]:
        steps = [
            tuple({s: (int(x[8 * b + 2 * s]), int(x[8 * b + 2 * s + 1])) for s in STATES if x[8 * b + 2 * s] >= 0} for b in STATES)
            for x in flat
        ]
        states = cheapest_states(steps, START, {s: CLOSING[s][0] for s in STATES})
        return [{"entered": a, "left": b} for a, b in zip([START, *states], [*states[:-1], None])]

    return pages.map(crossings)


@F.pandas_udf(REPAIR)
def page_repair(codes: pd.Series, entered: pd.Series, left: pd.Series) -> pd.DataFrame:
    pages = [(c, int(e), None if pd.isna(x) else int(x)) for c, e, x in zip(codes, entered, left)]
    # Short conversations are much alike.
    known = {page: repair_codes(*page) for page in set(pages)}
    found = [known[page] for page in pages]
    turns = [[{"row": row, "state": state} for row, state in kept] for _, _, kept in found]
    return pd.DataFrame({"cost": [f[0] for f in found], "audit": [f[1] for f in found], "turns": turns})


def repair_conversations(conversations: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Repair ``conversations`` (conv_id, turn, role, text); one row per conversation and page of turn numbers.

    Rows go by turn, those without one first, then by role and text. The first fault of a row counts: ``blank``,
    ``duplicate`` (role and text came before in the conversation) or ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate rows are deleted; keeping a truncated one costs 1. ``audit`` holds the letters of the
    edits, ``cost`` their sum, ``turns`` (role, text) what is left, ``initials`` the first letters of the roles
    before. A null role or text counts as empty, a null ``conv_id`` as a conversation, other columns are ignored, and
    an empty table gives no rows. Identical rows are counted before they are shuffled, however many there are.
    """
    spark = conversations.sparkSession
    path = run_folder(spark, "conversation-repair")
    rows = conversations.select(
        "conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    said = {"said": F.xxhash64("conv_id", "role", "text"), "said_too": F.xxhash64("text", "role", "conv_id")}
    first = rows.select("turn", *[value.alias(name) for name, value in said.items()]).groupBy(*said).agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
    first.where("first < last").drop("last").write.parquet(f"{path}/repeated")
    repeated = broadcast_if_small(spark.read.parquet(f"{path}/repeated"))
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumns(said)
    trimmed = F.rtrim("text", F.lit(WHITE))
    later = F.coalesce(F.col("turn") > F.col("first"), F.lit(False))
    marked = counted.join(repeated, [*said], "left").withColumns({"blank": trimmed == "", "later": later}).withColumn(
        "truncated", ~F.col("blank") & ~F.col("later") & ~F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    )
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
    code = F.when(F.col("blank") | F.col("later"), "x").when(~initial.isin("s", "u", "a"), "o").otherwise(initial)
    code = F.concat(F.when(F.col("truncated"), F.upper(code)).otherwise(code), F.expr("repeat('-', int(copies - 1))"))
    row = F.struct("turn", "role", "text", code.alias("code"), F.expr("repeat(rpad(left(role, 1), 1, ' '), int(copies))").alias("initials"))
    numbered = F.when(F.col("turn") > -(2**63), F.col("turn"))
    marked.groupBy("conv_id", F.expr(f"turn div {page_turns}").alias("page")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.min(numbered).alias("first_turn"), F.max(numbered).alias("last_turn"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - F.when(F.col("later"), 0).otherwise(1))).alias("duplicate"),
        F.sum(F.col("truncated").cast("bigint")).alias("truncated"),
    ).write.parquet(f"{path}/pages")
    pages = spark.read.parquet(f"{path}/pages").withColumn("codes", F.array_join("rows.code", ""))
    entries = _entries(pages).withColumnsRenamed({"conv_id": "of", "page": "at"})
    placed = pages.join(entries, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("page") == F.col("at")), "left")
    repaired = placed.withColumn("repair", page_repair("codes", F.coalesce("entered", F.lit(START)), "left"))

    def turn(kept):
        source = F.get("rows", kept["row"])
        role = F.when(kept["state"] == USER, NAMES[USER]).when(kept["state"] == ASSISTANT, NAMES[ASSISTANT])
        return F.struct(F.coalesce(role, source["role"]).alias("role"), F.when(kept["row"] < 0, "").otherwise(source["text"]).alias("text"))

    return repaired.select(
        "conv_id", "page", F.array_join("rows.initials", "").alias("initials"), "first_turn", "last_turn",
        F.size(F.array_distinct(F.filter("rows.turn", lambda x: x > -(2**63)))).alias("turn_numbers"),
        "blank", "duplicate", "truncated", "repair.cost", "repair.audit", F.transform("repair.turns", turn).alias("turns"),
    )


def _entries(pages: DataFrame) -> DataFrame:
    """(conv_id, page, entered, left) for conversations of several pages; only numbers of each page are gathered."""
    several = pages.select("conv_id", "page", "codes", F.count("*").over(Window.partitionBy("conv_id")).alias("pages")).where("pages > 1")
    steps = several.select("conv_id", "page", page_step("codes").alias("step"))
    whole = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("page", "step"))).alias("pages"))
    crossings = whole.select("conv_id", F.explode(F.arrays_zip(F.col("pages.page").alias("page"), page_crossings("pages.step").alias("crossing"))).alias("x"))
    return crossings.select("conv_id", "x.page", "x.crossing.entered", "x.crossing.left")


def summarise_repairs(pages: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, edits, and a digest of what is left.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours in an order of roles
    that no sound conversation has, ``repaired_sha256`` covers ``role:text`` of the remaining turns, one per line.
    Pages pass through in order, so memory stays bounded however long a conversation is.
    """
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    ordered = pages.withColumn("lines", F.when(F.size("turns") > 0, lines)).drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "page")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        of, now = None, None

        def done() -> list:
            low, high, distinct = now["span"]
            gaps = 0 if low is None else high - low + 1 - distinct
            return [of[0], gaps, *now["sums"][:3], now["illegal"], now["sums"][3], "".join(now["audit"]), now["digest"].hexdigest()]

        def table(found: list[list]) -> pa.RecordBatch:
            columns = [pa.array(column, pa.string() if i > 6 else pa.int64()) for i, column in enumerate(zip(*found))]
            return pa.record_batch(columns, ["conv_id", *names])

        for batch in batches:
            found = []
            for page in batch.to_pylist():
                if of != (page["conv_id"],):
                    if of:
                        found.append(done())
                    of = (page["conv_id"],)
                    now = {"span": (None, None, 0), "sums": [0] * 4, "illegal": 0, "before": "", "audit": [], "digest": hashlib.sha256(), "any": False}
                if page["first_turn"] is not None:
                    low, _, distinct = now["span"]
                    now["span"] = (page["first_turn"] if low is None else low, page["last_turn"], distinct + page["turn_numbers"])
                now["sums"] = [a + page[b] for a, b in zip(now["sums"], ["blank", "duplicate", "truncated", "cost"])]
                initials = now["before"] + page["initials"]
                now["illegal"] += sum(initials[i : i + 2] not in LEGAL for i in range(len(initials) - 1))
                now["before"] = initials[-1:]
                now["audit"].append(page["audit"])
                if page["lines"] is not None:
                    now["digest"].update((b"\n" if now["any"] else b"") + page["lines"].encode())
                    now["any"] = True
            if found:
                yield table(found)
        if of:
            yield table([done()])

    return ordered.mapInArrow(
        summarise,
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string",
    )
