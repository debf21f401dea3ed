"""Prefix tries of conversations: what many conversations have in common at their start.

Every distinct opening of conversations is a node.  Trainers use the trie to
compute shared openings once, and analysts to see where conversations part.

The trie is a burst trie.  A container holds the conversations below one trie
head.  A container of too many turns bursts: the turns that all of its
conversations still share become nodes, and the conversations move into new
containers by the turn that comes next.  Containers that are small enough are
sorted and swept into nodes, each inside one task.  Equal conversations are
counted first and travel as one, so every burst parts what it holds.

A turn is known by 128 bits of hashes of its role and text, so texts are read
once and never moved.  A conversation's turns form one row of 24 bytes a turn.

Odd input: a NULL role or text counts as an empty one.  A NULL turn number
comes first; turns of a conversation with equal numbers follow each other in a
repeatable order, and each repeated row is a turn.  Rows without a
conversation id are left out.  No conversation gives no node.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.words import list_values, whole_groups

# Turns that one task sweeps at once; a single longer conversation is swept alone.
CONTAINER_TURNS = 20_000
# Conversation ids that are joined to one piece of text before they are hashed.
_IDS_PER_BLOCK = 1024
_HEAD = ["parent_conv_id", "depth", "turn_a", "turn_b"]
_PATH = "array<struct<conv_id:bigint,depth:int>>"
_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def _turn_lists(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Per conversation its turns in order, three numbers each (two hashes, code points), and a key of the list."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    numbered = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).cast("long").alias("chars"))
    lists = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "a", "b", "chars"))).alias("turns"))
    if members is not None:
        everyone = members.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        lists = everyone.join(lists, "conv_id", "full")
    flat = F.flatten(F.transform("turns", lambda t: F.array(t.a, t.b, t.chars)))
    lists = lists.select("conv_id", F.coalesce(flat, F.array().cast("array<bigint>")).alias("turns"))
    return stored(lists.select("*", F.xxhash64(F.lit(1), "turns").alias("key_a"), F.xxhash64(F.lit(2), "turns").alias("key_b")),
                  "conversations")


def _equal_conversations(lists: DataFrame) -> DataFrame:
    """One row per distinct list of turns: its smallest conversation, their number and the hash of all their ids.

    A hash needs its input in order.  So ids are joined to blocks of text in
    parallel, and only whole blocks pass the task that hashes a list's ids.
    """
    blocks = lists.groupBy("key_a", "key_b", F.floor(F.col("conv_id") / _IDS_PER_BLOCK).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches):
        key, first, total, digest = None, 0, 0, None
        for batch in batches:
            found = []
            for *own, n, conv, ids in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "n", "conv_id", "ids"))):
                if own != key:
                    if key is not None:
                        found.append((first, total, digest.hexdigest()))
                    key, first, total, digest = own, conv, 0, hashlib.sha256()
                else:
                    digest.update(b",")
                total += n
                digest.update(ids.encode())
            yield _columns(found, ["conv_id", "n", "ends"], [pa.int64(), pa.int64(), pa.string()])
        if key is not None:
            yield _columns([(first, total, digest.hexdigest())], ["conv_id", "n", "ends"], [pa.int64(), pa.int64(), pa.string()])

    ordered = blocks.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "block")
    counted = ordered.mapInArrow(run, "conv_id long, n long, ends string")
    return stored(counted.join(lists.select("conv_id", "turns"), "conv_id").withColumn(
        "length", (F.size("turns") / 3).cast("int")), "sequences")


def _columns(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def _burst(rows: DataFrame) -> DataFrame:
    """One row per container: the turns shared by all its conversations, from its head on, and where they part."""
    rest = F.slice("turns", (F.col("depth") - 1) * 3 + 1, F.greatest(F.size("turns"), F.lit(1)))
    ends = rows.withColumn("rest", rest).groupBy(*_HEAD).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.first("path").alias("path"),
        F.min(F.struct("rest", "ends")).alias("low"), F.max("rest").alias("high"))
    # What the first and the last conversation in sorted order share, all between them share.
    differs = F.array_position(F.zip_with("low.rest", "high", lambda x, y: x.eqNullSafe(y)), False)
    shared = ends.withColumn("shared", F.floor((differs - 1) / 3).cast("int"))
    return shared.select(
        *_HEAD, "conv_id", "n", "path", F.slice("low.rest", 1, F.col("shared") * 3).alias("chain"),
        (F.col("depth") + F.col("shared") - 1).cast("int").alias("last"),
        F.when(F.size("low.rest") == F.col("shared") * 3, F.col("low.ends")).alias("ends"))


def _sweep(batches):
    """Nodes of whole containers; a container's head carries the path of the nodes above it."""
    for table, bounds in whole_groups(batches, _HEAD):
        offsets, values = list_values(table.column("turns"))
        turns = values.reshape(-1, 3)
        hashes, sizes = np.ascontiguousarray(turns[:, :2]), turns[:, 2]
        heads, above, convs, counts, ends = (
            table.column(c).to_pylist() for c in ("depth", "parent_conv_id", "conv_id", "n", "ends"))
        depth, parent, chars, last, head_rows = [], [], [], {}, {}
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            lists = [hashes[offsets[row] // 3 + heads[row] - 1:offsets[row + 1] // 3] for row in range(start, end)]
            keys = [part.tobytes() for part in lists]
            before, trail = lists[0][:0], []
            head_rows[len(depth)] = start
            for i in sorted(range(end - start), key=keys.__getitem__):
                own, row = lists[i], start + i
                both = min(len(before), len(own))
                unlike = np.flatnonzero((before[:both] != own[:both]).any(axis=1))
                shared = int(unlike[0]) if len(unlike) else both
                first, new = len(depth), len(own) - shared
                depth += range(heads[row] + shared, heads[row] + len(own))
                parent += [trail[shared - 1] if shared else -1, *range(first, first + new - 1)]
                chars += sizes[offsets[row + 1] // 3 - new:offsets[row + 1] // 3].tolist()
                trail[shared:] = range(first, first + new)
                last[trail[-1]] = row
                before = own
        yield _summed(depth, parent, chars, {node: (convs[row], counts[row], ends[row]) for node, row in last.items()},
                      {node: above[row] for node, row in head_rows.items()},
                      table.column("path").combine_chunks(), head_rows)


def _summed(depth, parent, chars, members, above, paths, head_rows) -> pa.RecordBatch:
    """Totals of every node from those below it; nodes come after their parents."""
    size = len(depth)
    conv, n, ends = [None] * size, [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, values in members.items():
        conv[node], n[node], ends[node] = values
    for node in range(size - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (n[node] - 1) * chars[node]
        up = parent[node]
        if up >= 0:
            conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
            n[up] += n[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    parents = [conv[up] if up >= 0 else above[node] for node, up in enumerate(parent)]
    taken = pa.array([head_rows.get(node) for node in range(size)], pa.int64())
    numbers = [pa.array(c, pa.int64()) for c in (parents, n, children, leaves, saved)]
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, pa.int64()), pa.array(depth, pa.int32()), *numbers, pa.array(ends, pa.string()), paths.take(taken)],
        [*(c.split()[0] for c in _NODE.split(", ")), "path"])


def _upper_nodes(bursts: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes of burst containers, with totals of everything below them."""
    chain_chars = F.filter("chain", lambda _, i: i % 3 == 2)
    own = (F.col("n") - 1) * F.aggregate(chain_chars, F.lit(0).cast("long"), lambda total, c: total + c)
    parts = swept.where("path is not null").select("path", "n_leaves", "saved_tokens").unionByName(
        bursts.select("path", F.lit(0).cast("long").alias("n_leaves"), own.alias("saved_tokens")))
    totals = parts.select("*", F.size("path").alias("steps"), F.posexplode("path").alias("at", "node")).groupBy(
        F.col("node.conv_id").alias("conv_id"), F.col("node.depth").alias("last")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.count_if(F.col("at") == F.col("steps") - 1).alias("parts"))
    chains = bursts.join(totals, ["conv_id", "last"], "left").fillna(0, ["below", "parts"]).fillna(1, ["n_leaves"]).select(
        "*", F.posexplode(chain_chars).alias("step", "chars")).withColumn("here", (F.col("depth") + F.col("step")).cast("int"))
    upwards = Window.partitionBy("conv_id", "last").orderBy(F.desc("here")).rowsBetween(Window.unboundedPreceding, 0)
    at_end = F.col("here") == F.col("last")
    return chains.select(
        "conv_id", F.col("here").alias("depth"),
        F.when(F.col("step") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(at_end, F.col("parts")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("below") + F.sum((F.col("n") - 1) * F.col("chars")).over(upwards)).alias("saved_tokens"),
        F.when(at_end, F.col("ends")).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None,
                      container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    ``members`` may list further conversations, which have no turn.  A node is
    named by ``conv_id``, the smallest conversation starting with it, and
    ``depth``, its number of turns; the root has depth 0 and no parent.
    ``n_convs`` conversations start with it, it has ``n_children`` and, in its
    subtree, ``n_leaves`` childless nodes.  ``saved_tokens`` adds up, over the
    subtree, the text that need not be processed again: every node's last text
    in code points, once for each conversation but the first.  ``ends_sha256``
    is the SHA-256 of the ids of the conversations that end with the node, in
    ascending order with commas between.
    """
    sequences = _equal_conversations(_turn_lists(turns, members))
    spark = turns.sparkSession
    top = stored(sequences.agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.min(F.when(F.col("length") == 0, F.col("ends"))).alias("ends"),
    ).where("n > 0").select(
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("turn_a"),
        F.lit(0).cast("long").alias("turn_b"), "conv_id", "n", F.array().cast(_PATH).alias("path"),
        F.array(*[F.lit(0).cast("long")] * 3).alias("chain"), F.lit(0).alias("last"), "ends"), "bursts")
    root = top.first()
    if root is None:
        return spark.createDataFrame([], _NODE)

    def below(rows: DataFrame, conv, last, path) -> DataFrame:
        """Containers for the conversations that go on after the node ``(conv, last)``."""
        return rows.where(F.col("length") > last).select(
            conv.alias("parent_conv_id"), (last + 1).cast("int").alias("depth"), F.get("turns", last * 3).alias("turn_a"),
            F.get("turns", last * 3 + 1).alias("turn_b"),
            F.concat(path, F.array(F.struct(conv.alias("conv_id"), last.cast("int").alias("depth")))).cast(_PATH).alias("path"),
            "turns", "length", F.col("conv_id"), "n", "ends")

    rows = below(sequences, F.lit(root["conv_id"]).cast("long"), F.lit(0), F.array().cast(_PATH))
    bursts, small = [top], []
    while True:
        oversized = stored(rows.groupBy(*_HEAD).agg(
            F.count("*").alias("lists"), F.sum(F.col("length") - F.col("depth") + 1).alias("size")).where(
            (F.col("lists") > 1) & (F.col("size") > container_turns)).select(*_HEAD), "oversized")
        if oversized.isEmpty():
            small.append(rows)
            break
        small.append(rows.join(oversized, _HEAD, "left_anti"))
        large = rows.join(oversized, _HEAD, "left_semi")
        parted = stored(_burst(large), "bursts")
        bursts.append(parted)
        nodes = parted.select(*_HEAD, F.col("conv_id").alias("node"), "last")
        rows = stored(below(large.join(nodes, _HEAD), F.col("node"), F.col("last"), F.col("path")), "containers")
    containers = reduce(DataFrame.unionByName, small).repartition(*_HEAD).sortWithinPartitions(*_HEAD)
    swept = stored(containers.mapInArrow(_sweep, f"{_NODE}, path {_PATH}"), "nodes")
    nodes = swept.drop("path").unionByName(_upper_nodes(reduce(DataFrame.unionByName, bursts), swept))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
