"""The prefix trie of a set of conversations: what they share from their first turn on.

Every turn gets an id of fixed width, so a conversation is a byte string and conversations
that begin alike share a prefix. These strings are sorted over all tasks. Each task builds
adaptive radix trees over blocks of neighbouring strings: chains of single children are
compressed to one path, and nodes change their layout as they fill. Branches may fall inside a
turn's id; only depths at the end of a turn are nodes of the result.

A node's conversations are neighbours, so nearly every node lies in one block as a whole and is
final there. Only nodes on the way to a block's first or last string can go on in another
block. Their parts are added up afterwards, whatever the number of blocks they spread over, so
a beginning that very many conversations share is no load for a single task."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import broadcast_if_small, staged
from cohortlens.session import shuffle_partitions

#: Bytes of a turn's id. Ids are digests; two turns among 2**50 get the same one with a chance of 2**-28.
WIDTH = 16
#: A block ends with the first of so many conversations and bytes of turn ids.
BLOCK_ROWS = 50_000
BLOCK_BYTES = 64_000_000
#: Children that a node lists one by one; beyond, it has a place for every byte.
LISTED = 48

NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Of a node that may go on in other blocks: its id and its parent's; the path it was met on and
#: whether this path is the one that counts it; bytes of its last text; and the ids that end here.
OPEN_COLUMNS = "id binary, parent_id binary, path long, counted boolean, text_bytes long, first_end long, ends string"


class RadixNode:
    """A node with the bytes that lead to it, its children by their first byte, and the
    places in the block of the strings that end here."""

    __slots__ = ("way", "bytes", "children", "ends", "below")

    def __init__(self, way: bytes):
        self.way, self.bytes, self.children, self.ends, self.below = way, bytearray(), [], [], None

    def child(self, byte: int) -> RadixNode | None:
        if self.bytes is None:
            return self.children[byte]
        at = self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, child: RadixNode) -> None:
        """Add a child, or put it in the place of the one with the same first byte."""
        byte = child.way[0]
        if self.bytes is not None and (at := self.bytes.find(byte)) >= 0:
            self.children[at] = child
        elif self.bytes is not None and len(self.bytes) < LISTED:
            self.bytes.append(byte)
            self.children.append(child)
        else:
            if self.bytes is not None:
                table: list[RadixNode | None] = [None] * 256
                for known, listed in zip(self.bytes, self.children):
                    table[known] = listed
                self.bytes, self.children = None, table
            self.children[byte] = child


def shared_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def radix_tree(keys: list[bytes]) -> RadixNode:
    root = RadixNode(b"")
    for place, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                child = RadixNode(key[at:])
                node.put(child)
            elif not key.startswith(child.way, at):
                same = shared_length(child.way, key[at : at + len(child.way)])
                upper = RadixNode(child.way[:same])
                child.way = child.way[same:]
                upper.put(child)
                node.put(upper)
                child = upper
            node, at = child, at + len(child.way)
        node.ends.append(place)
    return root


def prefix_ids(key: bytes) -> list[bytes]:
    """An id for every beginning of a conversation, from no turn to all turns."""
    so_far = sha256()
    found = [so_far.digest()[:WIDTH]]
    for at in range(0, len(key), WIDTH):
        so_far.update(key[at : at + WIDTH])
        found.append(so_far.digest()[:WIDTH])
    return found


def block_nodes(conv_ids: list[int], keys: list[bytes], sizes: list[list[int]], path: int):
    """Rows of NODE_COLUMNS and OPEN_COLUMNS for the trie of one block, whose strings are
    sorted. ``sizes`` has the bytes of each conversation's texts; paths that the block needs
    are numbered from ``path``."""
    edges = [keys[0]] if keys[0] == keys[-1] else [keys[0], keys[-1]]
    edge_ids = list(map(prefix_ids, edges))
    stem = shared_length(keys[0], keys[-1]) // WIDTH
    rows: list[list] = []
    root = radix_tree(keys)
    todo = [(root, -1, 0, False)]
    while todo:
        node, above, depth, entered = todo.pop()
        if not entered:
            todo.append((node, above, depth, True))
            todo += [(child, depth, depth + len(child.way), False) for child in node.children if child is not None]
            continue
        # Of all strings below: their number, smallest conversation, a place, how much they
        # share with the edges, leaves, saved bytes, and the topmost result rows.
        parts = [child.below for child in node.children if child is not None]
        if node.ends:
            place = node.ends[0]
            parts.append((len(node.ends), min(conv_ids[e] for e in node.ends), place, [shared_length(keys[place], e) for e in edges], 0, 0, []))
        n, first = sum(p[0] for p in parts), min(p[1] for p in parts)
        # What ends here shares no more than this node with the edges, its children may.
        place, shares = parts[0][2], [max(p[3][e] for p in parts) for e in range(len(edges))]
        leaves, saved, tops = sum(p[4] for p in parts), sum(p[5] for p in parts), max((p[6] for p in parts), key=len)
        for part in parts:
            if part[6] is not tops:
                tops += part[6]
        for at in range(depth // WIDTH * WIDTH, above, -WIDTH):
            turns = at // WIDTH
            text_bytes = sizes[place][turns - 1] if turns else 0
            leaves, saved = leaves or 1, saved + (n - 1) * text_bytes
            ends = ",".join(str(conv_ids[e]) for e in node.ends) if at == depth else ""
            row = [first, turns, None, n, len(tops), leaves, saved, sha256(ends.encode()).hexdigest()] + [None] * 7
            edge = next((e for e, shared in enumerate(shares) if shared >= at), None)
            if edge is not None:
                row[8:] = [edge_ids[edge][turns], edge_ids[edge][turns - 1] if turns else None, path + edge, True, text_bytes,
                           conv_ids[node.ends[0]] if ends else None, ends or None]
            for top in tops:
                if rows[top][8] is None:
                    rows[top][2], rows[top][9] = (first, None) if edge is None else (None, row[8])
            tops = [len(rows)]
            rows.append(row)
        for child in node.children:
            if child is not None:
                child.below = None
        node.below = n, first, place, shares, leaves, saved, tops
    if len(edges) == 2:  # the way to the last string begins with nodes counted on the other path
        for turns in range(stem + 1):
            ids = edge_ids[1]
            rows.append([None, turns, None, 0, 0, 0, 0, None, ids[turns], ids[turns - 1] if turns else None, path + 1, False, 0, None, None])
    return rows


def _streamed_digests(ends: DataFrame) -> DataFrame:
    """(id, ends_sha256) of nodes whose conversations end in several blocks. The lists are fed
    to the digest piece by piece, in order, and never held as a whole."""

    def run(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for node, text in zip(batch["id"], batch["ends"]):
                if node != current:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            yield pd.DataFrame(done, columns=["id", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["id", "ends_sha256"])

    ordered = ends.repartition("id").sortWithinPartitions("id", "first_end")
    return ordered.select("id", "ends").mapInPandas(run, "id binary, ends_sha256 string")


def _joined_parts(steps: DataFrame) -> DataFrame:
    """The nodes on the edges of blocks, each put together from its parts.

    Numbers of conversations add up. Leaves, children and saved bytes were counted in every
    block that has a part of the node; the surplus is taken off once, on the node's first
    path, and from there for all nodes above it on that path."""
    counted = F.col("counted")
    parts = F.count_if(counted)
    childless = F.count_if(counted & (F.col("n_children") == 0))
    merged = staged(
        steps.groupBy("id").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_id").alias("parent_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            (parts - 1).alias("again"), ((parts == childless).cast("long") - childless).alias("leaves_off"),
            ((parts - 1) * F.max("text_bytes")).alias("saved_back"), F.min(F.when(counted, F.col("path"))).alias("home"),
        ),
        "trie-edges",
    )
    upwards = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    at_home = lambda name: F.sum(F.when(F.col("path") == F.col("home"), F.col(name)).otherwise(0)).over(upwards)
    surplus = (
        steps.select("id", "path", "depth").join(merged.select("id", "home", "leaves_off", "saved_back"), "id")
        .select("id", at_home("leaves_off").alias("leaves_off"), at_home("saved_back").alias("saved_back"))
        .groupBy("id").agg(F.sum("leaves_off").alias("leaves_off"), F.sum("saved_back").alias("saved_back"))
    )
    repeated = merged.where("again > 0").groupBy(F.col("parent_id").alias("id")).agg(F.sum("again").alias("again"))
    digests = _streamed_digests(steps.where("ends is not null"))
    parents = merged.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    return (
        merged.drop("again", "leaves_off", "saved_back", "home").join(surplus, "id").join(repeated, "id", "left")
        .join(digests, "id", "left").join(parents, "parent_id", "left")
        .select(
            "id", "conv_id", "depth", "parent_conv_id", "n_convs",
            (F.col("n_children") - F.coalesce("again", F.lit(0))).alias("n_children"),
            (F.col("n_leaves") + F.col("leaves_off")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved_back")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )


def conversation_trie(conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id`` (integer) and ``turns``, an array of (role, text). A node
    is named by its smallest conversation and its depth in turns, its parent likewise. n_convs
    counts the conversations that begin so, n_children its continuations by one turn, n_leaves
    the nodes at or below it without any. saved_tokens adds up, for every node at or below it,
    the UTF-8 bytes of its last text times the conversations beyond the first: what a store or
    cache of shared beginnings saves. ends_sha256 is the digest of the conversations that end
    here, as ascending decimal numbers with commas.

    A null role or text counts as empty, null turns as none; a repeated row is one more
    conversation; rows without a conv_id take no part. An empty table has no nodes. One
    conversation's turn ids (16 bytes each) have to fit into a task's memory."""
    spark = conversations.sparkSession
    filled = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    turn_id = lambda t: F.left(F.sha2(F.concat(F.length(filled(t, "role")), F.lit(":"), filled(t, "role"), filled(t, "text")), 256), F.lit(2 * WIDTH))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keys = staged(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
            F.transform(turns, lambda t: F.octet_length(filled(t, "text"))).alias("sizes"),
        ),
        "turn-ids",
    )
    columns = [c.split()[0] for c in f"{NODE_COLUMNS}, {OPEN_COLUMNS}".split(", ")]

    def run(batches):
        path = TaskContext.get().partitionId() << 32
        rows, size = [], 0

        def finished():
            conv_ids, found, sizes = (list(column) for column in zip(*rows))
            return pd.DataFrame(block_nodes(conv_ids, found, sizes, path), columns=columns, dtype=object)

        for batch in batches:
            for row in zip(batch["conv_id"].tolist(), batch["key"], batch["sizes"]):
                rows.append(row)
                size += len(row[1])
                if len(rows) >= block_rows or size >= BLOCK_BYTES:
                    yield finished()
                    rows, size, path = [], 0, path + 2
        if rows:
            yield finished()

    ordered = keys.repartitionByRange(shuffle_partitions(spark), "key", "conv_id").sortWithinPartitions("key", "conv_id")
    found = staged(ordered.mapInPandas(run, f"{NODE_COLUMNS}, {OPEN_COLUMNS}"), "trie-nodes")
    edges = staged(_joined_parts(found.where("id is not null")), "trie-edges")
    parents = broadcast_if_small(edges.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("edge_conv_id")), F.lit(1))
    names = [c.split()[0] for c in NODE_COLUMNS.split(", ")]
    whole = (
        found.where("id is null").join(parents, "parent_id", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "edge_conv_id"))
    )
    return whole.select(names).union(edges.select(names))
