"""The prefix trie of conversations: which beginnings several of them share.

A node stands for one sequence of first turns.  Model servers and trainers that
keep the state of a node need not read its turns again for the next
conversation that begins alike.

Conversations are dealt into shards by ranges of their ids.  A shard lists the
distinct digests of its prefixes and gives each a slot of its own, without gaps
and ordered by depth, so a parent's slot comes before its children's.  Rows that
fall into one slot are checked to have the same last turn and the same parent,
which rules out that two prefixes share a digest.  Counts are scattered into flat
arrays by slot and summed from the deepest level up through the parent slots.

Spark then adds up the shards: first who passes through each node, which makes
the smallest conversation of a node its owner; then, with each node's own figures
counted only in the owner's shard, the sums over subtrees.  A beginning that all
conversations share is thus one row of each shard, however many they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.text_arrays import mix, powers
from paymart.session import work_dir

#: Turns of a shard, about; a task needs some 200 bytes for each.
SHARD_TURNS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
#: Odd bases of the two halves of a prefix digest.
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

LOCAL_NODES = "shard long, slot long, parent long, depth long, high long, low long, words long, members long, first long, inner boolean, ends string"


def _prefix_digests(turns: np.ndarray, places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each turn two 64-bit numbers that stand for it and all turns before it.

    `turns` holds 128-bit digests as two rows, `places` each turn's place in its
    conversation and `first` the row where that begins.
    """
    out = []
    for half, base in zip(turns, BASES, strict=True):
        total = np.zeros(len(half) + 1, np.uint64)
        np.cumsum(mix(half) * powers(base, int(places.max(initial=0)) + 1)[0][places], out=total[1:])
        out.append(mix(total[1:] - total[first]))
    return np.stack(out)


def build_shard(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, is_turn: np.ndarray) -> dict[str, np.ndarray | list[str]]:
    """The node table of some conversations, whose rows lie together in the order of ids and turns.

    Rows that are no turn only name a conversation.
    """
    names, counts = np.unique(ids, return_counts=True)
    conversation = np.repeat(np.arange(len(names)), counts)[is_turn]
    turns, words = turns[:, is_turn], words[is_turn]
    lengths = np.bincount(conversation, minlength=len(names))
    heads = np.cumsum(lengths) - lengths
    first = heads[conversation]
    depth = np.arange(len(conversation)) - first + 1
    digests = _prefix_digests(turns, depth - 1, first)

    # Slots: the rank of (depth, digest) among the distinct ones, after the root's slot 0.
    order = np.lexsort((digests[1], digests[0], depth))
    keys = np.stack([depth.astype(np.uint64)[order], *digests[:, order]])
    new = np.ones(len(order), bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
    slot = np.zeros(len(order), np.int64)
    slot[order] = np.cumsum(new)
    size = int(new.sum()) + 1
    before = np.where(depth == 1, 0, np.append(0, slot[:-1])[: len(slot)])
    parent, last = np.zeros(size, np.int64), np.zeros((2, size), np.uint64)
    parent[slot], last[:, slot] = before, turns
    if (parent[slot] != before).any() or (last[:, slot] != turns).any():
        raise ValueError("two different beginnings of conversations have one digest")

    level, own_words, code = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros((2, size), np.uint64)
    level[slot], own_words[slot], code[:, slot] = depth, words, digests
    end = np.zeros(len(names), np.int64)
    end[lengths > 0] = slot[(heads + lengths - 1)[lengths > 0]]
    members = sum_subtrees(np.bincount(end, minlength=size), parent, level)
    smallest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, names[conversation])
    smallest[0] = names[0]
    inner = np.zeros(size, bool)
    inner[parent[1:]] = True
    at = np.argsort(end, kind="stable")
    cuts = np.searchsorted(end[at], np.arange(size + 1))
    ends = [",".join(map(str, names[at[a:b]].tolist())) if a < b else None for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return {"slot": np.arange(size), "parent": parent, "depth": level, "high": code[0].view(np.int64), "low": code[1].view(np.int64), "words": own_words, "members": members, "first": smallest, "inner": inner, "ends": ends}


def sum_subtrees(values: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Add every slot's value to all slots above it, level by level from the deepest; slots are ordered by depth."""
    total = values.astype(np.int64)
    cuts = np.searchsorted(depth, np.arange(1, int(depth.max(initial=0)) + 2))
    for a, b in zip(cuts[-2::-1], cuts[:0:-1], strict=True):
        np.add.at(total, parent[a:b], total[a:b])
    return total


def _shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node table of the partition's conversations, named after the smallest of them."""
    ids, turns, words, is_turn = [], [], [], []
    for batch in batches:
        ids.append(batch.column(0).to_numpy())
        is_turn.append(batch.column(1).is_valid().to_numpy(zero_copy_only=False))
        turns.append(np.frombuffer(b"".join(x or bytes(16) for x in batch.column(1).to_pylist()), np.uint64).reshape(-1, 2).T)
        words.append(batch.column(2).to_numpy())
    if not sum(map(len, ids)):
        return
    ids = np.concatenate(ids)
    table = build_shard(ids, np.concatenate(turns, 1), np.concatenate(words), np.concatenate(is_turn))
    whole = pa.RecordBatch.from_pydict({"shard": np.full(len(table["slot"]), ids[0]), **table})
    for start in range(0, whole.num_rows, 50_000):
        yield whole.slice(start, 50_000)


def _sum_shard(table: pa.Table) -> pa.Table:
    """Sums over the subtrees of one shard's nodes, in which each node counts where its owner is."""
    nodes = {x: table.column(x).to_numpy() for x in table.column_names}
    order = np.argsort(nodes["slot"])
    nodes = {x: y[order] for x, y in nodes.items()}
    parent, depth = nodes["parent"], nodes["depth"]
    owned = nodes["first"] == nodes["owner"]
    saved = sum_subtrees(np.where(owned, (nodes["all_members"] - 1) * nodes["words"], 0), parent, depth)
    leaves = sum_subtrees(owned & ~nodes["all_inner"], parent, depth)
    children = np.bincount(parent[1:], owned[1:], len(parent)).astype(np.int64)
    above = pa.array(nodes["owner"][parent], mask=~owned | (depth == 0))
    return pa.table({"depth": depth, "high": nodes["high"], "low": nodes["low"], "conv_id": nodes["owner"], "n_convs": nodes["all_members"], "parent_conv_id": above, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node; a node's pieces follow each other and pass one at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, piece in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4)), strict=True):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["depth", "high", "low", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=["depth", "high", "low", "ends_sha256"])


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role", text_column: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one (depth 0) included.

    Returns conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id (conv_id of the beginning one turn shorter; null at depth 0),
    n_convs, n_children, n_leaves (beginnings in the subtree that no conversation
    goes on from), saved_tokens (over the subtree, words of each node's last turn
    times the conversations that need not read it again) and ends_sha256 (digest
    of the ids, ascending and joined by commas, of the conversations that end
    here).  conv_id and depth together name a node.

    Ids are integers; rows without one belong to no conversation and are left
    out.  Turns go by `order_column`, nulls first, and equal places by a digest of
    their content.  A null role or text counts as empty.  `conversations` may name
    further ids, so that those without any turn count too.  Other columns are
    ignored; a table without ids gives no node.  A single conversation must fit
    into a task (some 200 bytes a turn).
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "trie")
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in (role_column, text_column))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col(id_column).cast("long").alias("id"), F.col(order_column).alias("place"), content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        named = conversations.select(F.col(id_column).cast("long").alias("id")).distinct()
        rows = rows.unionByName(named.withColumns({"content": F.lit(None).cast("binary"), "words": F.lit(0).cast("long")}), allowMissingColumns=True)
    rows.where("id is not null").write.parquet(f"{folder}/turns")
    rows = spark.read.parquet(f"{folder}/turns")

    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // shard_turns + 1)
    dealt = rows.repartitionByRange(shards, "id").sortWithinPartitions("id", F.asc_nulls_first("place"), "content")
    dealt.select("id", "content", "words").mapInArrow(_shard_tables, LOCAL_NODES).write.parquet(f"{folder}/shards")
    local = spark.read.parquet(f"{folder}/shards")

    node = ["depth", "high", "low"]
    passing = local.groupBy(node).agg(F.sum("members").alias("all_members"), F.min("first").alias("owner"), F.max("inner").alias("all_inner"))
    placed = local.drop("ends", "members", "inner").join(passing, node)
    sums = "depth long, high long, low long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
    partial = placed.groupBy("shard").applyInArrow(_sum_shard, sums)
    added = [F.sum(x).alias(x) for x in ("n_children", "n_leaves", "saved_tokens")]
    nodes = partial.groupBy(node).agg(*(F.max(x).alias(x) for x in ("conv_id", "parent_conv_id", "n_convs")), *added)

    pieces = local.where("ends is not null").select(*node, "shard", "ends").repartition(shards, *node).sortWithinPartitions(*node, "shard")
    ends = pieces.mapInArrow(_hash_ends, "depth long, high long, low long, ends_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(ends, node, "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
