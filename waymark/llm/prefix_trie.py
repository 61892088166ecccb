"""The trie of conversations that begin alike, and what sharing their common starts would save.

Conversations are sorted by their turns and cut into shards of neighbours, so
that a start which very many share is spread over many tasks. A task writes
its shard's trie as balanced parentheses, one pair per node, and keeps the
least excess of every block of them. From these,

* the place where a node closes delimits its subtree,
* the rank of the leaf pairs ``()`` in between counts its leaves, and
* running sums over the nodes in order give members and savings.

Only the nodes on the first and last path of a shard, its spines, can go on in
another shard. Spines carry the totals of all that hangs off them and are
merged by the same encoding, level by level, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from waymark.llm.tasks import saved

#: Turns in a shard, at which it is cut; a shard has this many paths at least.
SHARD_TURNS = 1 << 17
SHARD_PATHS = 8

#: Parentheses with one least excess.
BLOCK = 256

ROOT = bytes(16)
_NOBODY = (1 << 63) - 1
NO_CONVERSATIONS = hashlib.sha256().hexdigest()


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_LONG, _LONGS = T.LongType(), T.ArrayType(T.LongType())

#: A path from the root: per node its id, its last turn's cost, and what is known of it and of finished subtrees below.
PATH = _schema(
    ids=T.ArrayType(T.BinaryType()),
    costs=_LONGS,
    convs=_LONGS,
    first=_LONGS,
    children=_LONGS,
    leaves=_LONGS,
    savings=_LONGS,
    ends=T.ArrayType(T.StringType()),
)
#: What a task returns: finished nodes, and its shard's spines in rows of their own.
NODE = _schema(
    id=T.BinaryType(),
    depth=_LONG,
    conv_id=_LONG,
    parent=T.BinaryType(),
    parent_conv_id=_LONG,
    n_convs=_LONG,
    n_children=_LONG,
    n_leaves=_LONG,
    saved_tokens=_LONG,
    ends_sha256=T.StringType(),
    spine=PATH,
)


class Parentheses:
    """A balanced sequence of +1 (open) and -1 (close), with the least excess of every block."""

    def __init__(self, signs: np.ndarray):
        self.excess = np.cumsum(signs, dtype=np.int64)
        self.opens = np.flatnonzero(signs > 0)
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(signs), BLOCK))

    def close(self, at: int) -> int:
        """Where the parenthesis opened at ``at`` closes: the next place with less excess, whole blocks skipped."""
        less = self.excess[at] - 1
        end = (at // BLOCK + 1) * BLOCK
        near = self.excess[at + 1 : end] == less
        if near.any():
            return at + 1 + int(near.argmax())
        start = end + int((self.least[end // BLOCK :] <= less).argmax()) * BLOCK
        return start + int((self.excess[start : start + BLOCK] == less).argmax())


class Shard:
    """The trie of some neighbouring paths, given in order. ``whole`` says that no other shard has any."""

    def __init__(self, paths: list[dict], whole: bool):
        self.ids, self.costs, self.depth, self.parent, self.ends = [], [], [], [], []
        points: dict[str, list[int]] = {c: [] for c in ("convs", "first", "children", "leaves", "savings")}
        signs: list[int] = []
        stack: list[int] = []
        for path in paths:
            shared = 0
            while shared < min(len(stack), len(path["ids"])) and self.ids[stack[shared]] == path["ids"][shared]:
                shared += 1
            signs += [-1] * (len(stack) - shared)
            del stack[shared:]
            for depth, node_id in enumerate(path["ids"]):
                if depth >= shared:
                    self.parent.append(stack[-1] if stack else -1)
                    stack.append(len(self.ids))
                    self.ids.append(node_id)
                    self.costs.append(path["costs"][depth])
                    self.depth.append(depth)
                    self.ends.append(None)
                    signs.append(1)
                    for column, values in points.items():
                        values.append(_NOBODY if column == "first" else 0)
                node = stack[depth]
                self.ends[node] = self.ends[node] or path["ends"][depth]
                for column, values in points.items():
                    value = path[column][depth]
                    values[node] = min(values[node], value) if column == "first" else values[node] + value
        self.spines = [] if whole else [list(range(len(paths[0]["ids"])))] + ([stack] if len(paths) > 1 else [])
        self._add_up(np.array(signs + [-1] * len(stack), dtype=np.int8), {c: np.array(v, np.int64) for c, v in points.items()})

    def _add_up(self, signs: np.ndarray, points: dict[str, np.ndarray]) -> None:
        tree = Parentheses(signs)
        closes = np.array([tree.close(int(at)) for at in tree.opens])
        n = len(closes)
        after = np.arange(n) + (closes - tree.opens + 1) // 2  # nodes are in the order in which they open

        def below(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[after] - sums[:n]

        done = np.ones(n, dtype=bool)
        for spine in self.spines:
            done[spine] = False
        parent = np.array(self.parent)
        first = points["first"].tolist()
        for node in range(n - 1, 0, -1):
            first[self.parent[node]] = min(first[self.parent[node]], first[node])
        convs = below(points["convs"])
        children = points["children"] + np.bincount(parent[1:][done[1:]], minlength=n)
        leaf_pairs = (closes == tree.opens + 1) & done & (points["children"] == 0)
        leaves = below(leaf_pairs + points["leaves"])
        savings = below(np.where(done, (convs - 1) * np.array(self.costs, np.int64), 0) + points["savings"])
        totals = {"convs": convs, "leaves": leaves, "savings": savings}
        hanging = np.flatnonzero(done & (parent >= 0) & ~done[parent])  # finished subtrees right below a spine
        for column, total in totals.items():
            carried = points[column].copy()
            np.add.at(carried, parent[hanging], total[hanging])
            totals[column] = np.where(done, total, carried)
        self.done = done
        self.totals = {"first": first, "children": children.tolist()} | {c: v.tolist() for c, v in totals.items()}

    def rows(self) -> Iterator[dict]:
        """Finished nodes, then the spines."""
        t = self.totals
        for node in np.flatnonzero(self.done).tolist():
            up = self.parent[node]
            yield {
                "id": self.ids[node],
                "depth": self.depth[node],
                "conv_id": t["first"][node],
                "parent": self.ids[up] if up >= 0 and not self.done[up] else None,
                "parent_conv_id": t["first"][up] if up >= 0 and self.done[up] else None,
                "n_convs": t["convs"][node],
                "n_children": t["children"][node],
                "n_leaves": t["leaves"][node],
                "saved_tokens": t["savings"][node],
                "ends_sha256": self.ends[node] or NO_CONVERSATIONS,
            }
        told: set[int] = set()
        for spine in self.spines:
            path = {"ids": [self.ids[v] for v in spine], "costs": [self.costs[v] for v in spine], "ends": [self.ends[v] for v in spine]}
            path["first"] = [t["first"][v] for v in spine]
            for column in ("convs", "children", "leaves", "savings"):  # once, where both spines share a node
                path[column] = [0 if v in told else t[column][v] for v in spine]
            told.update(spine)
            yield {"spine": path}


def _encoder(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = to_arrow_schema(NODE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            for path in batch.to_pylist():
                held.append(path)
                turns += len(path["ids"])
                if not whole and turns >= SHARD_TURNS and len(held) >= SHARD_PATHS:
                    yield pa.RecordBatch.from_pylist(list(Shard(held, whole).rows()), schema)
                    held, turns = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(list(Shard(held, whole).rows()), schema)

    return encode


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of all starts of each conversation: a hash of the start before and of the turn added."""
    for batch in batches:
        ids = []
        for turns in batch.column("turns").to_pylist():
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["content"], digest_size=16).digest())
            ids.append(path)
        costs = [[0, *[t["cost"] for t in turns]] for turns in batch.column("turns").to_pylist()]
        columns = [batch.column("conv_id"), pa.array(ids, pa.list_(pa.binary())), pa.array(costs, pa.list_(pa.int64()))]
        columns.append(pa.array([path[-1] for path in ids], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "ids", "costs", "end"])


def _ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest id and digest of the conversations with one end, read in order; none is held back."""
    end, n, first, digest = None, 0, None, None
    done: list[tuple] = []
    for batch in batches:
        at = 0
        ends, convs = batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()
        while at < len(ends):
            to = at + 1
            while to < len(ends) and ends[to] == ends[at]:
                to += 1
            listed = ",".join(map(str, convs[at:to]))
            if ends[at] != end:
                if end is not None:
                    done.append((first, n, digest.hexdigest()))
                end, n, first, digest = ends[at], 0, convs[at], hashlib.sha256()
            else:
                listed = "," + listed
            digest.update(listed.encode())
            n += to - at
            at = to
        yield _ends_batch(done)
        done = []
    if end is not None:
        yield _ends_batch([(first, n, digest.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "n": pa.int64(), "sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _paths(turns: DataFrame, conversations: DataFrame | None, cost: Column) -> DataFrame:
    """One row per different conversation: its path, the smallest id that has it, their number and digest."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    known = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", content.alias("content"), cost.cast("bigint").alias("cost"))
    rows = turns.select("conv_id", known.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    gathered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    chained = gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["content"].alias("content"), t["cost"].alias("cost"))).alias("turns"))
    convs = saved(chained.mapInArrow(_chain, "conv_id bigint, ids array<binary>, costs array<bigint>, end binary"), "trie-paths")
    by_end = convs.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    ends = by_end.mapInArrow(_ending, "conv_id bigint, n bigint, sha256 string")
    return convs.select("conv_id", "ids", "costs").join(ends, "conv_id")


def _with_totals(paths: DataFrame) -> DataFrame:
    """Paths as the encoding takes them: the conversations count at the node where they end."""
    above = F.size("ids") - 1

    def at_end(value: Column, elsewhere: Column) -> Column:
        return F.concat(F.array_repeat(elsewhere, above), F.array(value))

    none = F.array_repeat(F.lit(0).cast("bigint"), F.size("ids"))
    columns = {
        "convs": at_end(F.col("n"), F.lit(0).cast("bigint")),
        "first": at_end(F.col("conv_id"), F.lit(_NOBODY)),
        "children": none,
        "leaves": none,
        "savings": none,
        "ends": at_end(F.col("sha256"), F.lit(None).cast("string")),
    }
    return paths.select("ids", "costs", *[c.alias(name) for name, c in columns.items()])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> DataFrame:
    """One row per distinct start of the conversations, from the empty one at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    by number, those without one first, and equal numbers in the order of a
    hash of their content. A null role or text is empty. Rows without a
    ``conv_id`` belong to no conversation. ``conversations`` may name ids that
    are to count although they have no turn. ``cost`` is what a turn costs, by
    default the bytes of its text.

    Returns per node ``conv_id`` (the smallest conversation that starts so),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (in its subtree: each turn's
    cost times all conversations that share it but one) and ``ends_sha256`` (of
    the ids, ascending and joined by commas, of the conversations that end
    there). Without conversations there is no node.
    """
    cost = F.coalesce(F.octet_length("text"), F.lit(0)) if cost is None else cost
    ordered = _paths(turns, conversations, cost).repartitionByRange("ids").sortWithinPartitions("ids")
    levels = [saved(_with_totals(ordered).mapInArrow(_encoder(whole=False), NODE), "trie-level")]
    while True:
        spines = levels[-1].where(F.col("spine").isNotNull()).select("spine.*")
        size = spines.agg(F.count(F.lit(1)).alias("paths"), F.coalesce(F.sum(F.size("ids")), F.lit(0)).alias("turns")).first()
        shards = min(-(-size.turns // SHARD_TURNS), -(-size.paths // SHARD_PATHS))
        whole = shards <= 1
        spread = spines.repartition(1) if whole else spines.repartitionByRange(shards, "ids")
        levels.append(saved(spread.sortWithinPartitions("ids").mapInArrow(_encoder(whole), NODE), "trie-level"))
        if whole:
            break
    nodes = [level.where(F.col("spine").isNull()).drop("spine") for level in levels]
    merged = nodes[1]
    for more in nodes[2:]:
        merged = merged.unionByName(more)
    everything = nodes[0].unionByName(merged)
    parents = merged.select(F.col("id").alias("parent"), F.col("conv_id").alias("of_parent"))
    below_spines = everything.where(F.col("parent").isNotNull()).join(parents, "parent").withColumn("parent_conv_id", F.col("of_parent"))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return everything.where(F.col("parent").isNull()).select(*columns).unionByName(below_spines.select(*columns))
