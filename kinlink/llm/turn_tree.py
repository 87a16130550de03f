"""The tree of conversation beginnings: which conversations share their first turns, and how many.

Conversations that begin with the same turns share a path from the root of the tree, so a model needs
to read those turns once only. Turns are reduced to ids, and conversations are sorted by their ids and
cut into ranges of about equal size. Each task lays its conversations out as a matrix with one column
for every turn, padded at the end, and sorts its rows. A column whose value differs from the row above
starts a new node, and so does every later column of that row; sums over the rows between two starts
describe a node. Only nodes that run over the end of a range lie in several tasks. These few are added
up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlink.sources.staging import stage

ID_BYTES = 16
# Turns laid out at a time, so that one long conversation does not widen the matrix of all others.
COLUMNS = 16
# Conversations in a range. One row of ids stands for each in memory.
RANGE_ROWS = 20_000
# Rows that show where the neighbouring ranges end and begin; they do not count as conversations.
BEFORE, AFTER = 1, 2

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = (
    "range int, node long, parent long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends binary, ends_sha256 string, shared string, parent_shared boolean, first boolean"
)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, sizes): the ids of each conversation's turns, end to end, and their bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("turn", role.alias("role"), turn_id.alias("id"), F.octet_length(text).alias("size"))
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = rows.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("ids"), F.col("turns.size").alias("sizes"))
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        nothing = F.array().cast("array<int>")
        rows = rows.join(listed, "conv_id", "full").select(
            "conv_id", F.coalesce("ids", F.lit(b"")).alias("ids"), F.coalesce("sizes", nothing).alias("sizes")
        )
    return rows


def _ranges(rows: DataFrame) -> DataFrame:
    """Deal the conversations into ranges of their sorted ids, each with its neighbours' edges."""
    n = max(1, -(-rows.count() // RANGE_ROWS))
    rows = rows.repartitionByRange(n, "ids", "conv_id").withColumn("range", F.spark_partition_id())
    rows = stage(rows.withColumn("guard", F.lit(0)), "ranges")
    edges = rows.groupBy("range").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    along = Window.orderBy("range")
    edges = edges.select("range", F.lag("high").over(along).alias("before"), F.lead("low").over(along).alias("after"))
    guards = edges.select("range", F.stack(F.lit(2), F.lit(BEFORE), F.col("before"), F.lit(AFTER), F.col("after")).alias("guard", "ids"))
    guards = guards.where("ids IS NOT NULL").select(
        F.lit(None).cast("long").alias("conv_id"), "ids", F.array().cast("array<int>").alias("sizes"), "range", "guard"
    )
    return rows.union(guards)


class _Tree:
    """The nodes of one range, parents before children, as columns that grow level by level."""

    def __init__(self, conv_ids: np.ndarray, lengths: np.ndarray, guards: np.ndarray):
        self.conv_ids, self.lengths, self.guards = conv_ids, lengths, guards
        every = np.zeros(1, dtype=np.int64)
        # The root holds all conversations of all ranges.
        flags = BEFORE * np.any(guards == BEFORE) + AFTER * np.any(guards == AFTER)
        self.levels = [{
            "parent": every - 1, "depth": every, "row": every, "flags": every + flags,
            "conv_id": every + conv_ids.min(), "n_convs": every + np.count_nonzero(guards == 0),
            "size": every,
        }]
        self.count = 1
        self.last = np.zeros(len(conv_ids), dtype=np.int64)

    def add_columns(self, first: int, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Add the nodes of ``COLUMNS`` turns from number ``first`` on."""
        rows = np.flatnonzero(self.lengths > first)
        columns = np.arange(COLUMNS)
        inside = first + columns < self.lengths[rows, None]
        matrix = np.where(inside, ids[np.minimum(starts[rows, None] + first + columns, len(ids) - 1)], -1)
        order = np.lexsort([*matrix.T[::-1], self.last[rows]])
        rows, matrix, inside = rows[order], matrix[order], inside[order]
        changed = np.ones(matrix.shape, dtype=bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= np.diff(self.last[rows]) != 0
        np.logical_or.accumulate(changed, axis=1, out=changed)
        conv_ids, guards = self.conv_ids[rows], self.guards[rows]
        for k in range(COLUMNS):
            begin = np.flatnonzero(changed[:, k])
            real = inside[begin, k]
            node = np.cumsum(real) - 1 + self.count
            top = rows[begin]
            level = {
                "parent": self.last[top],
                "depth": np.full(len(begin), first + k + 1),
                "row": top,
                "flags": np.bitwise_or.reduceat(guards, begin),
                "conv_id": np.minimum.reduceat(conv_ids, begin),
                "n_convs": np.add.reduceat((guards == 0).astype(np.int64), begin),
                # The guards' own sizes are not known: take the greatest in the node.
                "size": np.maximum.reduceat(np.where(inside[:, k] & (guards == 0), sizes[np.minimum(starts[rows] + first + k, len(sizes) - 1)], 0), begin),
            }
            self.levels.append({name: column[real] for name, column in level.items()})
            members = np.repeat(np.where(real, node, -1), np.diff(np.append(begin, len(rows))))
            self.last[rows] = np.where(inside[:, k], members, self.last[rows])
            self.count += int(real.sum())
            if not real.any():
                break

    def nodes(self) -> dict[str, np.ndarray]:
        """All nodes, with what their subtrees add up to in this range.

        A node that an earlier range has too was counted there, and so was a leaf that goes on in a
        later one; so sums over ranges count everything once.
        """
        found = {name: np.concatenate([level[name] for level in self.levels]) for name in self.levels[0]}
        parent, here = found["parent"], found["n_convs"] > 0
        new = here & (found["flags"] & BEFORE == 0)
        extended = np.zeros(len(parent), dtype=bool)
        extended[parent[1:][here[1:]]] = True
        leaves = (here & ~extended & (found["flags"] & AFTER == 0)).astype(np.int64)
        saved = (found["n_convs"] - new) * found["size"]
        children = np.bincount(parent[1:][new[1:]], minlength=len(parent))
        edges = np.cumsum([0, *[len(level["parent"]) for level in self.levels]])
        for a, b in zip(edges[-2:0:-1], edges[:1:-1], strict=True):
            # The children of one parent stand together.
            if a < b:
                begin = np.flatnonzero(np.diff(parent[a:b], prepend=-1))
                up = parent[a:b][begin]
                leaves[up] += np.add.reduceat(leaves[a:b], begin)
                saved[up] += np.add.reduceat(saved[a:b], begin)
        return found | {"n_children": children, "n_leaves": leaves, "saved_tokens": saved, "new": new, "here": here}


def _range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range of conversations."""
    guards = table["guard"].to_numpy()
    greatest = np.iinfo(np.int64).max
    conv_ids = table["conv_id"].fill_null(greatest).to_numpy()
    texts = table["ids"].combine_chunks().cast(pa.large_binary())
    lengths = pc.binary_length(texts).to_numpy() // ID_BYTES
    starts = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(texts.to_pylist()), dtype=f"V{ID_BYTES}")
    halves = flat.view(np.uint64).reshape(-1, 2)
    _, ids = np.unique(halves, axis=0, return_inverse=True) if len(halves) else (None, np.zeros(1, dtype=np.int64))
    # Guards have no sizes; theirs are filled up so that places stay the same.
    sizes = np.zeros(max(1, len(flat)), dtype=np.int64)
    sizes[: len(flat)][np.repeat(guards == 0, lengths)] = pc.list_flatten(table["sizes"]).to_numpy()

    tree = _Tree(conv_ids, lengths, guards)
    for first in range(0, int(lengths.max()), COLUMNS):
        tree.add_columns(first, ids.ravel(), starts, sizes)
    found = tree.nodes()

    # Conversations that end at a node, by node and number.
    own = np.flatnonzero(guards == 0)
    own = own[np.lexsort([conv_ids[own], tree.last[own]])]
    edges = np.searchsorted(tree.last[own], np.arange(tree.count + 1))
    shared = found["flags"] > 0
    keys, ends, digests = [None] * tree.count, [None] * tree.count, [None] * tree.count
    nothing = hashlib.sha256(b"").hexdigest()
    printed = conv_ids[own].astype(str).tolist()
    for node in np.flatnonzero(found["here"]).tolist():
        listed = ",".join(printed[edges[node] : edges[node + 1]]).encode()
        if shared[node]:
            ends[node] = listed
        else:
            digests[node] = hashlib.sha256(listed).hexdigest() if listed else nothing
    for guard in np.flatnonzero(guards).tolist():
        # A shared node is known in every range by the hash of the turns that lead to it.
        path, node = [], int(tree.last[guard])
        while node >= 0:
            path.append(node)
            node = int(found["parent"][node])
        beginning = hashlib.sha256()
        for depth, node in enumerate(reversed(path)):
            if depth:
                place = int(starts[guard]) + depth - 1
                beginning.update(flat[place].tobytes())
            keys[node] = beginning.hexdigest()

    here = found["here"]
    parents = np.maximum(found["parent"], 0)
    columns = {
        "range": pa.array(np.full(tree.count, table["range"][0].as_py(), dtype=np.int32)),
        "node": pa.array(np.arange(tree.count)),
        "parent": pa.array(found["parent"]),
        "depth": pa.array(found["depth"]),
        "conv_id": pa.array(found["conv_id"]),
        **{name: pa.array(found[name].astype(np.int64)) for name in _SUMS},
        "ends": pa.array(ends, pa.binary()),
        "ends_sha256": pa.array(digests, pa.string()),
        "shared": pa.array(keys, pa.string()),
        "parent_shared": pa.array(shared[parents]),
        "first": pa.array(found["new"]),
        "parent_conv_id": pa.array(found["conv_id"][parents], mask=found["parent"] < 0),
    }
    return pa.table(columns).filter(pa.array(here))


def _digests(pieces: DataFrame) -> DataFrame:
    """(shared, ends_sha256): the hash of each node's pieces (shared, range, ends), joined in order.

    The pieces of a node stream through one task; only one at a time is in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hashed, empty = None, hashlib.sha256(), True

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"shared": [key], "ends_sha256": [hashed.hexdigest()]})

        for batch in batches:
            for shared, ends in zip(batch.column(0), batch.column(2), strict=True):
                if shared.as_py() != key:
                    if key is not None:
                        yield done()
                    key, hashed, empty = shared.as_py(), hashlib.sha256(), True
                if len(ends.as_py()):
                    hashed.update(ends.as_py() if empty else b"," + ends.as_py())
                    empty = False
        if key is not None:
            yield done()

    ordered = pieces.select("shared", "range", "ends").repartition("shared").sortWithinPartitions("shared", "range")
    return ordered.mapInArrow(digest, "shared string, ends_sha256 string")


def turn_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    taken in the order of ``turn`` (null first), equal ones by role and then by a hash of the text; a row
    that comes twice is two turns. A null role or text is empty, and rows without conv_id are ignored.
    ``conversations`` may list further conv_ids, which have no turns. Of each node the result has:

    * ``conv_id``, the smallest conversation that begins so, and ``depth``, the number of turns: the two
      identify a node; and ``parent_conv_id``, which with depth - 1 identifies its parent (root: null)
    * ``n_convs``, ``n_children`` and ``n_leaves``: how many conversations begin so, how many nodes are
      one turn longer, and how many below it, itself included, nothing follows on
    * ``saved_tokens``: the bytes of text that need not be read again, in it and below it
    * ``ends_sha256``: SHA-256 of the conversations that end here, ascending, joined by commas

    Without conversations the result is empty.
    """
    rows = _ranges(stage(_sequences(turns, conversations), "sequences"))
    nodes = stage(rows.groupBy("range").applyInArrow(_range_nodes, f"{_NODES}, parent_conv_id long"), "nodes")

    shared = nodes.where("shared IS NOT NULL")
    totals = shared.groupBy("shared").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS])
    totals = stage(totals.join(_digests(shared), "shared"), "totals")
    known = shared.select("range", "node", "shared").join(totals.select("shared", F.col("conv_id").alias("above")), "shared")
    known = known.select("range", F.col("node").alias("parent"), "above")

    inner = nodes.where("shared IS NULL")
    merged = nodes.where("first AND shared IS NOT NULL").select("range", "parent", "depth", "shared", "parent_conv_id", "parent_shared")
    merged = merged.join(totals, "shared").select(inner.drop("node", "ends", "shared", "first").columns)
    rows = inner.select(merged.columns).union(merged)
    # Most nodes have their parent in their own range alone.
    below = rows.where("parent_shared").join(known, ["range", "parent"], "left")
    below = below.withColumn("parent_conv_id", F.col("above")).select(rows.columns)
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    return rows.where("NOT parent_shared").select(columns).union(below.select(columns))
