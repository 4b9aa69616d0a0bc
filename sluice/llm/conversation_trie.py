"""A trie of conversations: what they share from their first turn on, and how many tokens sharing would save.

A node stands for one distinct sequence of first turns and is named by a 128-bit running digest of it. Rows are
counted by digest with Spark, so a beginning that very many conversations share is aggregated before it is shuffled.

Sums over subtrees are taken in shards of whole conversations. A shard numbers its distinct nodes with a minimal
perfect hash, checks the digest kept in each slot, scatters the nodes' own values into flat arrays and adds each
depth to the slots of its parents, the deepest first. Each value enters through the smallest conversation that has
the node, so the shards' results for a node only have to be added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import run_folder

SHARD_ROWS = 1 << 20
NODE = ["node", "node_too"]
PARENT = ["parent", "parent_too"]
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
PATHS = "conv_id bigint, depth bigint, node bigint, node_too bigint, parent bigint, parent_too bigint, words bigint, last boolean"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit keys under a hash function chosen by ``seed``."""
    keys = (keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ keys >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ keys >> np.uint64(33)


class NodeSlots:
    """A minimal perfect hash of distinct 128-bit digests (n x 2) onto the slots 0 to n - 1.

    Each level has twice as many places as keys are left; a key alone in its place gets the next free slot, the
    others go on to the next level. ``find`` compares the digest stored in the slot, so that an unknown one is told.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.stored = np.zeros_like(digests)
        left, taken = np.arange(len(digests)), 0
        while len(left):
            places = self._places(digests[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            slots = taken + np.cumsum(alone) - 1
            settled = alone[places]
            self.stored[slots[places[settled]]] = digests[left[settled]]
            self.levels.append((alone, slots))
            taken += int(settled.sum())
            left = left[~settled]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return ((mixed(digests[:, 0], 2 * level + 1) + mixed(digests[:, 1], 2 * level + 2)) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            places = self._places(digests[left], level, len(alone))
            here = alone[places]
            found[left[here]] = slots[places[here]]
            left = left[~here]
        known = found >= 0
        found[known] = np.where((self.stored[found[known]] == digests[known]).all(axis=1), found[known], -1)
        return found


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``nodes`` (n x 2) and the sums of ``values`` (n x k) over their subtrees.

    Rows may repeat nodes. A parent that is not among the nodes gets nothing.
    """
    distinct, first = np.unique(nodes, axis=0, return_index=True)
    table = NodeSlots(distinct)
    slots = table.find(nodes)
    sums = np.zeros((len(distinct), values.shape[1]), np.int64)
    np.add.at(sums, slots, values)
    parent, depth = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
    at = table.find(distinct)
    parent[at], depth[at] = table.find(parents[first]), depths[first]
    # Parents lie one depth higher, so every slot is complete when its own depth comes.
    order = np.argsort(-depth, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        rows = rows[(parent[rows] >= 0) & (depth[rows] > 0)]
        np.add.at(sums, parent[rows], sums[rows])
    return table.stored, sums


def _paths(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """A row for each conversation and depth, the root's depth 0 included, with its node and the node before."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.lit(1).alias("kind"), F.col("turn").cast("bigint"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    members = (conversations if members is None else members).where("conv_id IS NOT NULL")
    roots = members.select(F.col("conv_id").cast("bigint")).distinct().selectExpr("conv_id", "0 AS kind", "CAST(NULL AS bigint) AS turn", "CAST(NULL AS binary) AS said", "0L AS words")
    ordered = roots.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "said")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, depth, waiting = ROOT, 0, None
        for batch in batches:
            rows = [] if waiting is None else [waiting]
            for conv_id, said, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "words"))):
                if said is None:
                    before, node, depth = ROOT, ROOT, 0
                else:
                    before, node, depth = node, xxhash.xxh3_128_digest(node + said), depth + 1
                rows.append((conv_id, depth, node, before, words))
            if rows:
                # The last row may still be followed by a turn of the same conversation.
                waiting = rows[-1]
                yield _path_batch(rows)
        if waiting is not None:
            yield _path_batch([waiting, None])

    return ordered.select("conv_id", "said", "words").mapInArrow(walk, PATHS)


def _path_batch(rows: list) -> pa.RecordBatch:
    """All rows but the last; a row is the last of its conversation if another one follows."""
    ids = [row and row[0] for row in rows]
    rows = rows[:-1]
    digests = np.frombuffer(b"".join(row[2] + row[3] for row in rows), "<i8").reshape(-1, 4)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.int64()),
        *(pa.array(np.ascontiguousarray(digests[:, i])) for i in range(4)),
        pa.array([row[4] for row in rows], pa.int64()), pa.array([a != b for a, b in zip(ids, ids[1:])], pa.bool_()),
    ]
    return pa.record_batch(columns, ["conv_id", "depth", *NODE, *PARENT, "words", "last"])


def _summed(paths: DataFrame, shard_rows: int) -> DataFrame:
    """(node, n_leaves, saved_tokens) over subtrees, from paths with the values that each row brings in.

    Shards end between conversations. One longer than a shard has shards of its own, from its end on, and carries
    what it has brought in so far to the next.
    """
    ordered = paths.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        now, count, carried, is_long = None, 0, 0, False

        def summed() -> pa.RecordBatch:
            rows = np.concatenate(held)
            held.clear()
            nodes, sums = subtree_sums(rows[:, 2:4].view(np.uint64), rows[:, 4:6].view(np.uint64), rows[:, 1], rows[:, 6:8])
            columns = [*nodes.view(np.int64).T, *sums.T]
            return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], [*NODE, "n_leaves", "saved_tokens"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            cuts = [0, *np.flatnonzero(np.diff(rows[:, 0])) + 1, len(rows)]
            for part in map(rows.__getitem__, map(slice, cuts, cuts[1:])):
                if part[0, 0] != now:
                    now, is_long = part[0, 0], part[0, 1] >= shard_rows
                    if held and count + part[0, 1] >= shard_rows:
                        yield summed()
                        count = 0
                elif not held:
                    part[0, 6:8] += carried
                held.append(part)
                count += len(part)
                if is_long and count >= shard_rows and part[-1, 1] > 0:
                    carried = sum(x[:, 6:8].sum(axis=0) for x in held)
                    yield summed()
                    count = 0
        if held:
            yield summed()

    partial = ordered.select("conv_id", "depth", *NODE, *PARENT, "leaf", "saved").mapInArrow(
        add_up, "node bigint, node_too bigint, n_leaves bigint, saved_tokens bigint"
    )
    return partial.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _ends(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) for nodes at which conversations end; the ids pass through in order and are not gathered."""
    ordered = paths.where("last").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            found = []
            for *node, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if node != now:
                    if now:
                        found.append((*now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], [*NODE, "ends_sha256"])
        if now:
            yield pa.record_batch([pa.array([x]) for x in (*now, digest.hexdigest())], [*NODE, "ends_sha256"])

    return ordered.mapInArrow(digests, "node bigint, node_too bigint, ends_sha256 string")


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The nodes of the trie of ``conversations`` (conv_id, turn, role, text).

    Each node has the smallest ``conv_id`` that begins with it, its ``depth``, the ``parent_conv_id`` of the node
    before (null for the root), the conversations ``n_convs`` that begin with it, ``n_children``, the ``n_leaves``
    below it, and ``saved_tokens``: the words that need not be read again in its subtree, if each node is read once.
    ``ends_sha256`` covers the ids of the conversations that end there, in order, with commas between.

    Turns go by number, those without one first; equal numbers go in an order fixed by role and text. A null role or
    text counts as empty. ``members`` (conv_id) may name conversations without any turn, which belong to the root.
    Rows without a ``conv_id`` belong to no conversation, other columns are ignored, an empty table gives no rows.
    """
    spark = conversations.sparkSession
    path = run_folder(spark, "conversation-trie")
    _paths(conversations, members).write.parquet(f"{path}/paths")
    paths = spark.read.parquet(f"{path}/paths")
    paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *[F.min(c).alias(c) for c in PARENT],
        F.count("*").alias("n_convs"), F.max("words").alias("words"),
    ).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), F.col("parent_too").alias("node_too")).agg(F.count("*").alias("n_children"))
    nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    # Every value enters the sums once, with the conversation that names its node.
    own = counted.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    brought = paths.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"])
    parents = counted.where("n_children > 0").select(F.col("node").alias("parent"), F.col("node_too").alias("parent_too"), F.col("conv_id").alias("parent_conv_id"))
    return (
        counted.join(_summed(brought, shard_rows), NODE).join(_ends(paths), NODE, "left").join(parents, PARENT, "left")
        .select(
            "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
