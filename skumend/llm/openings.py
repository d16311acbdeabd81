"""What conversations have in common from their first turn on, as a tree of shared openings.

A node is an opening: a sequence of turns with which at least one conversation
starts.  The tree tells how many conversations share it, where they part, and how
many tokens are saved if each shared opening is read or computed only once.

Conversations are put in order of their turns' fingerprints and dealt to shards
by ranges of that order, so conversations that share an opening lie together.  A
shard numbers its fingerprints and builds a ternary search tree over the numbers,
inserting the middle conversation of each stretch first, which keeps the tree
balanced.  One pass from the last node to the first adds up members, leaves and
savings.  Only openings at either end of a shard can go on in the next one; these
are merged afterwards, less what neighbouring shards counted twice.

Defined results: turns are taken in order of ``turn``, NULL first, then of role;
NULL roles and texts are empty; rows without ``conv_id`` are ignored; other
columns are ignored; repeated rows are turns of their own; no conversations give
no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skumend.llm.storage import small, stored

#: Turns in one shard, about; the longest conversation may exceed it.
SHARD_TURNS = 500_000
#: Conversations whose ids travel in one row to be hashed.
IDS_IN_ROW = 4096

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_ROWS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, node string, parent string, place long, ends string, first array<string>, last array<string>, words array<long>"
)


class TernaryTree:
    """A node holds one turn, links to nodes with a smaller and a larger turn at the same place, and to the next place.

    Node 0 is the empty opening; as a link, 0 means none.  Nodes come after their parents.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth, self.words = [-1], [-1], [0], [0]
        self.smaller, self.larger, self.after = [0], [0], [0]

    def insert(self, turns: list[int], words: list[int]) -> int:
        """Add a sequence of turns and return its last node."""
        at = 0
        for turn, size in zip(turns, words, strict=True):
            links, owner = self.after, at
            found = links[owner]
            while found and self.turn[found] != turn:
                links, owner = (self.smaller if turn < self.turn[found] else self.larger), found
                found = links[owner]
            if not found:
                found = links[owner] = len(self.turn)
                for column, value in (
                    (self.turn, turn), (self.parent, at), (self.depth, self.depth[at] + 1), (self.words, size),
                    (self.smaller, 0), (self.larger, 0), (self.after, 0),
                ):
                    column.append(value)
            at = found
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the empty opening to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def middles(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each stretch before its halves."""
    stretches = [(0, n)]
    for a, b in stretches:
        if a < b:
            middle = (a + b) // 2
            yield middle
            stretches += [(a, middle), (middle + 1, b)]


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_rows(paths: list[str], words: list[list[int]], ids: np.ndarray, shard: int) -> list[dict]:
    """Nodes of the conversations of one shard, which come in order of ``paths``, then ``ids``.

    Openings that other shards may hold too have a ``node`` name and no digest.
    The last row has the names along both ends of the shard.
    """
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]] + [len(paths)]
    prints = [np.frombuffer(paths[i].encode(), "S32") for i in starts[:-1]]
    _, numbers = np.unique(np.concatenate(prints), return_inverse=True)
    numbers = np.split(numbers, np.cumsum([len(p) for p in prints])[:-1])
    tree, ends = TernaryTree(), [0] * len(prints)
    for i in middles(len(prints)):
        ends[i] = tree.insert(numbers[i].tolist(), words[starts[i]])
    n = len(tree.turn)
    convs, least, children, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    members: dict[int, np.ndarray] = {}
    for node, a, b in zip(ends, starts[:-1], starts[1:], strict=True):
        members[node] = ids[a:b]
        convs[node], least[node] = b - a, int(ids[a])
    for node in range(n - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (convs[node] - 1) * tree.words[node]
        up = tree.parent[node]
        if up >= 0:
            convs[up] += convs[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    names: dict[int, str] = {}
    for end in (0, -1):
        name = hashlib.md5(usedforsecurity=False)
        for node, turn in zip(tree.path(ends[end]), [b"", *prints[end].tolist()], strict=True):
            name.update(turn)
            names[node] = name.hexdigest()
    rows, place = [], shard << 32
    for node in range(n):
        up, ending = tree.parent[node], members.get(node, ids[:0])
        row = {
            "conv_id": least[node], "depth": tree.depth[node], "n_convs": convs[node], "n_children": children[node],
            "n_leaves": leaves[node], "saved_tokens": saved[node], "node": names.get(node), "parent": names.get(up),
        }
        if up >= 0 and up not in names:
            row["parent_conv_id"] = least[up]
        if node not in names:
            row["ends_sha256"] = hashlib.sha256(_joined(ending).encode()).hexdigest()
        rows.append(row)
        for i in range(0, len(ending) if node in names else 0, IDS_IN_ROW):
            rows.append({"node": names[node], "place": place, "ends": _joined(ending[i : i + IDS_IN_ROW])})
            place += 1
    first, last = ([names[node] for node in tree.path(ends[end])] for end in (0, -1))
    along = np.cumsum([tree.words[node] for node in tree.path(ends[-1])]).tolist()
    return [*rows, {"place": shard, "first": first, "last": last, "words": along}]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    shard = TaskContext.get().partitionId()
    rows = shard_rows(table["path"].to_pylist(), table["words"].to_pylist(), table["conv_id"].to_numpy(), shard)
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), **dict.fromkeys(_COUNTS, pa.int64())}
    kinds |= dict.fromkeys(("ends_sha256", "node", "parent"), pa.string()) | {"place": pa.int64(), "ends": pa.string()}
    kinds |= {"first": pa.list_(pa.string()), "last": pa.list_(pa.string()), "words": pa.list_(pa.int64())}
    for i in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_pylist(rows[i : i + 50_000], pa.schema(kinds))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each ``node``, whose ``ends`` come one after the other; none is held as a whole."""
    at, digest = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if node != at:
                if at is not None:
                    done.append((at, digest.hexdigest()))
                at, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "digest"])
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([digest.hexdigest()])], ["node", "digest"])


def _counted_twice(rows: DataFrame) -> DataFrame:
    """What to add to nodes because two neighbouring shards both hold an opening.

    One row for each shard comes together here: the names along its ends.
    """
    before = Window.orderBy("place")
    ends = rows.where("last is not null").select(
        "first", F.lag("last").over(before).alias("last"), F.lag("words").over(before).alias("words")
    )
    # Names stand for whole openings, so all places up to the last shared one are equal.
    same = F.size(F.filter(F.arrays_zip("first", "last"), lambda p: p["first"] == p["last"]))
    ends = ends.where("last is not null").withColumn("same", same)
    return ends.select("*", F.posexplode(F.slice("last", 1, F.col("same"))).alias("i", "node")).select(
        "node",
        F.lit(0).cast("long").alias("n_convs"),
        F.when(F.col("i") < F.col("same") - 1, -1).otherwise(0).cast("long").alias("n_children"),
        F.when(F.col("same") == F.size("last"), -1).otherwise(0).cast("long").alias("n_leaves"),
        (F.get("words", F.col("same") - 1) - F.when(F.col("i") > 0, F.get("words", F.col("i") - 1)).otherwise(0)).alias("saved_tokens"),
    )


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each opening of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name further ones, without turns.  Columns:
    ``conv_id``, the smallest conversation with this opening; ``depth``, its turns;
    ``parent_conv_id``, the same for the opening one turn shorter; ``n_convs``;
    ``n_children``, openings one turn longer; ``n_leaves``, longest openings from
    here on; ``saved_tokens``, words of shared turns from here on that needn't be
    read again; ``ends_sha256``, a digest of the ids of the conversations that end here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.struct(
        "turn",
        role.alias("role"),
        F.md5(F.concat_ws(" ", F.length(role), role, text).cast("binary")).alias("print"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    marks = turns.select(F.col("conv_id").cast("long").alias("conv_id"), mark.alias("mark"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    convs = marks.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("mark")).alias("marks"))
    convs = stored(convs.select("conv_id", F.array_join("marks.print", "").alias("path"), F.col("marks.words").alias("words")), "turns")
    n_turns = convs.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // SHARD_TURNS))
    ranges = convs.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = stored(ranges.mapInArrow(_shards, _ROWS), "openings")

    nodes = rows.where("depth is not null")
    ends = rows.where("ends is not null").select("node", "place", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "place").select("node", "ends").mapInArrow(_digests, "node string, digest string")
    edges = nodes.where("node is not null").unionByName(_counted_twice(rows), allowMissingColumns=True)
    edges = edges.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), *[F.sum(c).alias(c) for c in _COUNTS]
    )
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    edges = stored(edges.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("digest", nothing)).drop("digest"), "edges")
    above = small(edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    inner = nodes.where("node is null").select("conv_id", "depth", "parent", "parent_conv_id", *_COUNTS, "ends_sha256")
    found = inner.unionByName(edges.drop("node"), allowMissingColumns=True).join(above, "parent", "left")
    return found.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_COUNTS, "ends_sha256")
