"""The prefix trie of conversations: how many start alike, and what sharing their beginnings would save.

A node is a distinct sequence of first turns. Conversations become lists of turn ids (hashes of role and text).
Equal lists are counted first, so that one conversation repeated a million times is one row from there on, and the
distinct lists are dealt to shards by range. A shard sorts its lists as padded matrices of turn ids with numpy's
lexsort. Column by column, a mask of rows that differ from the row before, OR-ed with that of the columns before,
marks where nodes start, and reduceat aggregates the rows of every node.

Nodes along a shard's first and last list can go on in other shards. Each shard therefore knows the first list of
the next one. Of a node that goes on there, it leaves the node itself to be counted by the last shard that has it;
all other figures of such nodes add up over the shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripflow.llm.tables import written

#: Numbers in a list for each turn: two hashes and the text's bytes.
_PER_TURN = 3
_NONE = np.iinfo(np.int64).max
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns): one row per conversation, its turns in order as numbers.

    `turns` has conv_id (an integer), turn, role and text; other columns are not read. Turns are ordered by `turn`,
    null first, and turns with equal numbers by role, then hash. A null role or text counts as empty. Repeated rows
    are turns of their own. Rows without conv_id are left out. `conversations` may name conversations (conv_id)
    that have no turns; they get an empty list.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(named.withColumn("t", F.lit(None)), allowMissingColumns=True)
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"], t["size"]))).alias("turns"))


def _codes(values: np.ndarray) -> np.ndarray:
    """Numbers from 1 in the order of the rows; equal rows have equal ones."""
    order = np.lexsort(values.T[::-1])
    codes = np.empty(len(values), dtype=np.int64)
    codes[order] = np.cumsum(np.concatenate(([1], (np.diff(values[order], axis=0) != 0).any(axis=1)))) if len(values) else 0
    return codes


def _in_order(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Order of the lists, prefixes before what extends them.

    Lists are compared `width` turns at a time, and only those that are longer go on, so one very long list doesn't
    widen the matrix of all others.
    """
    order = np.argsort(lengths > 0, kind="stable")
    places = np.flatnonzero(lengths[order] > 0)
    group, at = np.zeros(len(places), dtype=np.int64), 0
    while len(places):
        rows = order[places]
        columns = at + np.arange(width)
        matrix = codes[np.minimum(starts[rows][:, None] + columns, len(codes) - 1)]
        matrix[columns >= lengths[rows][:, None]] = 0
        longer = lengths[rows] > at + width
        sort = np.lexsort((longer, *matrix.T[::-1], group))
        order[places] = rows[sort]
        changed = (np.diff(group[sort]) != 0) | (np.diff(matrix[sort], axis=0) != 0).any(axis=1)
        group = np.concatenate(([0], np.cumsum(changed)))[longer[sort]]
        places, at = places[longer[sort]], at + width
    return order


def _path_keys(values: np.ndarray) -> list[bytes]:
    """A key of each prefix of a list, from the empty one on."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for row in values:
        running.update(row.tobytes())
        keys.append(running.digest())
    return keys


def shard_nodes(shard: pa.Table, width: int = 16) -> pa.Table:
    """The nodes of one shard's lists. The row without `members`, if any, is the first list of the next shard."""
    lists = shard.column("turns").combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, _PER_TURN)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False) // _PER_TURN
    starts = np.cumsum(lengths) - lengths
    members = shard.column("members").fill_null(0).to_numpy()
    smallest = shard.column("conv_id").fill_null(_NONE).to_numpy()
    codes = _codes(values)
    order = _in_order(codes, starts, lengths, width)
    edges = [order[0], *np.flatnonzero(members == 0).tolist()]
    keys = [_path_keys(values[starts[e] : starts[e] + lengths[e]]) for e in edges]

    levels, rows, depth = [], order, 0
    above, starts_node = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)) == 0
    while len(rows):
        first = np.flatnonzero(starts_node)
        head = rows[first]
        level = {
            "above": above[first],
            "n_convs": np.add.reduceat(members[rows], first),
            "conv_id": np.minimum.reduceat(smallest[rows], first),
            "ends_conv_id": np.where(lengths[head] == depth, smallest[head], _NONE),
            "size": values[starts[head] + depth - 1, 2] if depth else np.zeros(1, dtype=np.int64),
            "goes_on": np.logical_or.reduceat(members[rows] == 0, first),
            "key": [None] * len(first),
        }
        node = np.cumsum(starts_node) - 1
        for edge, path in zip(edges, keys):
            if depth < len(path):
                level["key"][node[np.flatnonzero(rows == edge)[0]]] = path[depth]
        levels.append(level)
        longer = lengths[rows] > depth
        rows, above = rows[longer], node[longer]
        code = codes[starts[rows] + depth]
        starts_node = np.concatenate(([True], (np.diff(above) != 0) | (np.diff(code) != 0)))[: len(rows)]
        depth += 1

    below = None
    for level in reversed(levels):
        n = len(level["n_convs"])
        here = (~level["goes_on"]).astype(np.int64)
        level["saved_bytes"] = (level["n_convs"] - here) * level["size"]
        level["n_children"], level["n_leaves"] = np.zeros(n, dtype=np.int64), here
        if below:
            add = lambda x: np.bincount(below["above"], weights=x, minlength=n).astype(np.int64)
            level["n_children"] = add(~below["goes_on"])
            level["n_leaves"] = here * (np.bincount(below["above"], minlength=n) == 0) + add(below["n_leaves"])
            level["saved_bytes"] = level["saved_bytes"] + add(below["saved_bytes"])
        below = level

    parts, parent = [], None
    for depth, level in enumerate(levels):
        real = level["n_convs"] > 0
        count = len(real)
        parent_id = parent["conv_id"][level["above"]] if parent else np.full(count, _NONE)
        columns = {
            "depth": np.full(count, depth),
            "conv_id": level["conv_id"],
            "parent_conv_id": parent_id,
            "ends_conv_id": level["ends_conv_id"],
            **{name: level[name] for name in _SUMS},
        }
        part = pa.table({name: pa.array(x, pa.int64(), mask=x == _NONE) for name, x in columns.items()})
        part = part.append_column("key", pa.array(level["key"], pa.binary()))
        parent_keys = [parent["key"][i] for i in level["above"].tolist()] if parent else [None] * count
        parts.append(part.append_column("parent_key", pa.array(parent_keys, pa.binary())).filter(pa.array(real)))
        parent = level
    return pa.concat_tables(parts)


def trie(lists: DataFrame, turns_per_shard: int = 1 << 20) -> DataFrame:
    """One row per node of the trie of `turn_lists`.

    conv_id is the smallest conversation that starts with the node's turns, depth their number, parent_conv_id the
    parent's conv_id (null at the root), n_convs the conversations that start so, n_children the nodes one turn
    longer, n_leaves the nodes at or below it without children. saved_bytes is what storing each node's last text
    once would save at and below it. ends_conv_id is the smallest conversation without further turns, null if there
    is none. Without conversations there are no nodes.
    """
    spark = lists.sparkSession
    distinct = written(lists.groupBy("turns").agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id")), "turn-lists")
    size = distinct.agg(F.sum(F.size("turns") / _PER_TURN + 1)).first()[0] or 0
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(size // turns_per_shard) + 1)
    shards = written(distinct.repartitionByRange(n_shards, "turns").withColumn("shard", F.spark_partition_id()), "turn-shards")
    # One row per shard, so the window's single task stays small.
    firsts = shards.groupBy("shard").agg(F.min("turns").alias("turns"))
    following = firsts.withColumn("turns", F.lead("turns").over(Window.orderBy("shard"))).where("turns IS NOT NULL")

    def nodes_of(key: tuple, shard: pa.Table) -> pa.Table:
        nodes = shard_nodes(shard)
        return nodes.append_column("shard", pa.array(np.full(len(nodes), key[0].as_py()), pa.int32()))

    longs = ", ".join(f"{name} long" for name in ("depth", "conv_id", "parent_conv_id", "ends_conv_id", *_SUMS))
    rows = shards.unionByName(following, allowMissingColumns=True)
    nodes = written(rows.groupBy("shard").applyInArrow(nodes_of, f"{longs}, key binary, parent_key binary, shard int"), "trie-nodes")

    edge = nodes.where("key IS NOT NULL")
    merged = edge.groupBy("key").agg(
        *[F.first(c).alias(c) for c in ("depth", "parent_key")],
        *[F.min(c).alias(c) for c in ("conv_id", "ends_conv_id")],
        *[F.sum(c).alias(c) for c in _SUMS],
    )
    merged = written(merged, "trie-edges")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("whole_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_conv_id"]
    edge_nodes = merged.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("whole_parent"))
    # A parent such as the root can have a large share of all nodes below it; within a shard they are few.
    in_shard = edge.select("shard", F.col("key").alias("parent_key")).join(parents, "parent_key")
    inner = nodes.where("key IS NULL").join(in_shard, ["shard", "parent_key"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("whole_parent", "parent_conv_id"))
    return inner.select(*columns).unionByName(edge_nodes.select(*columns))
