"""A trie of conversations: which beginnings they share, and what encoding each only once would save.

A turn is a digest of its role and text, a conversation the sequence of its turns. Equal conversations
are counted first. The different ones are range-partitioned in the order of their sequences, so that
every task holds a bounded, contiguous part of the trie, however many conversations begin alike. A
task builds a z-fast trie: each compacted node is hashed at its two-fattest depth, a binary search
over depths finds where a conversation leaves the trie, and conversations are inserted in batches.
Its edges are then expanded to one row per turn. Only nodes on the border between two parts occur in
both; their figures add up, because each part knows how far its first and last conversation continue
in its neighbours.

Roles and texts that are null count as empty. Turns are ordered by number, null first; turns with the
same number by role, then by digest, so that repeated rows are turns of their own. Rows without a
conversation id are left out. No conversations give no nodes. One row holds a conversation's digests, 20 bytes
for each turn; texts are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.staging import stage

#: Bytes of a turn in a sequence: its digest, and the length of its text.
TURN, DIGEST = 20, 16
TURNS_PER_TRIE = 1 << 20
BATCH = 1 << 12
NODES = (
    "id binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved bigint, ends string, shared boolean, parent_shared boolean"
)
NO_ENDS = sha256(b"").hexdigest()


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the greatest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """The lower end of a compacted edge. ``ids`` are digests of all beginnings of one conversation through it."""

    __slots__ = ("depth", "ids", "path", "parent", "children", "members", "least", "ends", "leaves", "saved", "owned")

    def __init__(self, depth: int, ids: list[bytes], path: bytes, parent: Node | None):
        self.depth, self.ids, self.path, self.parent = depth, ids, path, parent
        self.children: dict[bytes, Node] = {}
        self.members, self.least, self.ends = 0, None, None
        self.leaves = self.saved = self.owned = 0

    def begins(self, ids: list[bytes]) -> bool:
        return self.depth < len(ids) and self.ids[self.depth] == ids[self.depth]


class ZFastTrie:
    def __init__(self):
        root = md5().digest()
        self.root = Node(0, [root], b"", None)
        self.handles: dict[bytes, Node] = {}

    def _hang(self, node: Node, parent: Node) -> None:
        """Make ``node`` a child of ``parent`` and enter it at its handle."""
        node.parent = parent
        parent.children[node.ids[parent.depth + 1]] = node
        self.handles[node.ids[two_fattest(parent.depth, node.depth)]] = node

    def locate(self, ids: list[bytes]) -> Node:
        """The deepest node that a conversation passes before it leaves the trie."""
        found, high = self.root, len(ids) - 1
        while found.depth < high:
            depth = two_fattest(found.depth, high)
            node = self.handles.get(ids[depth])
            if node is None:
                high = depth - 1
            elif node.begins(ids):
                found = node
            else:
                return node.parent
        return found

    def insert(self, top: Node, ids: list[bytes], path: bytes) -> Node:
        """The node where a conversation ends, made if need be. ``top`` is a node that it passes."""
        length = len(ids) - 1
        while top.depth < length:
            child = top.children.get(ids[top.depth + 1])
            if child is None:
                leaf = Node(length, ids, path, top)
                self._hang(leaf, top)
                return leaf
            if not child.begins(ids):
                low, high = top.depth + 1, min(length, child.depth)
                while low < high:
                    middle = (low + high + 1) // 2
                    if ids[middle] == child.ids[middle]:
                        low = middle
                    else:
                        high = middle - 1
                del self.handles[child.ids[two_fattest(top.depth, child.depth)]]
                fork = Node(low, child.ids, child.path, top)
                self._hang(fork, top)
                self._hang(child, fork)
                child = fork
            top = child
        return top

    def nodes(self) -> list[Node]:
        """All nodes, parents before children."""
        found = [self.root]
        for node in found:
            found += node.children.values()
        return found


def beginnings(path: bytes) -> list[bytes]:
    """Digests of the first 0, 1, 2, ... turns of a sequence."""
    digest = md5()
    ids = [digest.digest()]
    for at in range(0, len(path), TURN):
        digest.update(path[at : at + TURN])
        ids.append(digest.digest())
    return ids


def build_part(rows: pa.Table) -> pa.Table:
    """The nodes of one part of the trie, with figures that add up over all parts."""
    paths = rows["path"].to_pylist()
    trie, sequences = ZFastTrie(), [beginnings(path) for path in paths]
    members, least, ends = (rows[name].to_pylist() for name in ("members", "conv_id", "ends"))
    for low in range(0, len(paths), BATCH):
        batch = range(low, min(low + BATCH, len(paths)))
        exits = [trie.locate(sequences[k]) for k in batch]
        for k, top in zip(batch, exits):
            end = trie.insert(top, sequences[k], paths[k])
            end.members, end.least, end.ends = members[k], least[k], ends[k]
    before, after = rows["before"][0].as_py(), rows["after"][0].as_py()
    earlier = set(sequences[paths.index(min(paths))][: before + 1])
    last = sequences[paths.index(max(paths))]
    shared = earlier | set(last[: after + 1])
    continued = last[-1] if after == len(last) - 1 else None

    nodes, lines = trie.nodes(), []
    chars = lambda node, depth: int.from_bytes(node.path[depth * TURN - TURN + DIGEST : depth * TURN])
    # upwards: a node's own figures, then its edge, then its parent's sums
    for node in reversed(nodes):
        if not node.children and node.ids[node.depth] != continued:
            node.leaves = 1
        if node.parent:
            up = node.parent
            up.members += node.members
            up.least = node.least if up.least is None else min(up.least, node.least)
            up.leaves += node.leaves
            up.owned += node.ids[up.depth + 1] not in earlier
            up.saved += node.saved + sum((node.members - (node.ids[d] not in earlier)) * chars(node, d) for d in range(up.depth + 1, node.depth + 1))
    # downwards: one line for each turn of an edge
    for node in nodes:
        saved, children, ended = node.saved, node.owned, node.ends
        for depth in range(node.depth, node.parent.depth if node.parent else -1, -1):
            own = node.ids[depth]
            above = node.ids[depth - 1] if depth else None
            saved += (node.members - (own not in earlier)) * chars(node, depth) if depth else 0
            parent = None if not depth else node.parent.least if depth == node.parent.depth + 1 else node.least
            lines.append((own, above, depth, node.least, parent, node.members, children, node.leaves, saved, ended, own in shared, not depth or above in shared))
            children, ended = int(own not in earlier), None
    names = [part.split()[0] for part in NODES.split(", ")]
    types = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.table([pa.array(column, types[part.split()[1]]) for column, part in zip(zip(*lines), NODES.split(", "))], names)


def _common_turns(a: str, b: str) -> Column:
    """With how many equal turns two sequences begin; -1 if one of them is null."""

    @F.arrow_udf("int")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            if x is None or y is None:
                found.append(-1)
                continue
            n = min(len(x), len(y))
            differ = np.frombuffer(x, np.uint8, n) != np.frombuffer(y, np.uint8, n)
            found.append(int(differ.argmax() if differ.any() else n) // TURN)
        return pa.array(found, pa.int32())

    return common(F.col(a), F.col(b))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path): each conversation as the digests of its turns in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 2 * (TURN - DIGEST), "0"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), role.alias("role"), digest.alias("digest"))
    gathered = turns.filter("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    found = gathered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"))
    if conversations is None:
        return found
    everyone = conversations.filter("conv_id is not null").select("conv_id").distinct()
    return everyone.join(found, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends) from rows sorted by key and id: SHA-256 of each key's ids, joined by commas."""
    key, digest = None, sha256()
    for batch in batches:
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        done, low = [], 0
        while low < len(keys):
            high = low + 1
            while high < len(keys) and keys[high] == keys[low]:
                high += 1
            if keys[low] == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = keys[low], sha256()
            digest.update(",".join(map(str, ids[low:high])).encode())
            low = high
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()), pa.array([d for _, d in done], pa.string())], ["key", "ends"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_trie: int = TURNS_PER_TRIE) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    ``conversations`` may name further ids, of conversations without turns. A node is named by its depth and
    ``conv_id``, the smallest conversation that begins with it. ``saved_tokens`` counts the characters that need not be
    encoded again if its subtree is encoded once; ``ends_sha256`` is a digest of the conversations that end there.
    """
    spark = turns.sparkSession
    sequences = stage(_sequences(turns, conversations), "sequences", sampled=False)
    by_end = sequences.select(F.md5("path").alias("key"), "conv_id")
    ends = by_end.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_list_digests, "key string, ends string")
    different = sequences.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("members"))
    different = stage(different.join(ends, F.md5("path") == F.col("key")).drop("key"), "conversations", sampled=False)

    total = different.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TURN // turns_per_trie + 1)
    ranged = stage(different.repartitionByRange(parts, "path").withColumn("part", F.spark_partition_id()), "ranges", sampled=False)
    # one row per part: how many turns its first and last conversation share with the neighbours
    in_order = Window.orderBy("part")
    bounds = ranged.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    bounds = bounds.withColumn("previous", F.lag("high").over(in_order)).withColumn("next", F.lead("low").over(in_order))
    bounds = bounds.select("part", _common_turns("previous", "low").alias("before"), _common_turns("high", "next").alias("after"))
    built = stage(ranged.join(F.broadcast(bounds), "part").groupBy("part").applyInArrow(build_part, NODES), "trie", sampled=False)

    border = built.filter("shared").groupBy("id", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
        F.max("ends").alias("ends"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    inner = built.filter("not shared")
    below = inner.filter("parent_shared").drop("parent_conv_id").unionByName(border, allowMissingColumns=True)
    parents = border.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = inner.filter("not parent_shared").select(columns).unionByName(below.join(parents, "parent", "left").select(columns))
    return found.select(*columns[:6], F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
