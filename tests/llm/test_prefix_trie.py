"""The prefix trie against all beginnings counted one by one, on made-up conversations."""

import random
from hashlib import sha256

import pytest

from cohortlens.llm.prefix_trie import conversation_trie, radix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, id string, depth int, path int"


def frame(spark, conversations):
    """Conversations with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in conversations], SCHEMA).repartition(5)


def plain_trie(conversations):
    nodes = {}
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    ends = {}
    for conv_id, turns in conversations:
        ends.setdefault(tuple((role or "", text or "") for role, text in turns or []), []).append(conv_id)
    children = {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(nodes, key=len, reverse=True):
        below = [totals[child] for child in children.get(node, [])]
        saved = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children.get(node, [])), *totals[node],
            sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, members in nodes.items()
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_nodes_equal_all_counted_beginnings(spark, block):
    draw = random.Random(block)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", "hi"), ("assistant", ""), (None, None), ("user", "x" * 5000)]
    made = [[draw.choice(turns) for _ in range(draw.randrange(7))] for _ in range(150)]
    made += [[turns[0]] * 3] * 90 + [[turns[0]] * 40, [turns[0]] * 60, [turns[0]] * 60 + [turns[1]], [], None]
    conversations = list(zip(draw.sample(range(10_000), len(made)), made))
    assert rows(conversation_trie(frame(spark, conversations), block)) == plain_trie(conversations)


def test_missing_ids_repeats_and_empty_tables(spark):
    turns = [("user", "a"), ("assistant", "b")]
    given = [(3, turns), (3, turns), (5, turns[:1])]
    assert rows(conversation_trie(frame(spark, given + [(None, turns)]))) == plain_trie(given)
    assert rows(conversation_trie(frame(spark, []))) == []


def test_tree_nodes_hold_more_children_than_they_list():
    keys = sorted(bytes([a, b]) for a in range(3) for b in range(256))
    tree = radix_tree(keys)
    assert [len(tree.child(a).children) for a in range(3)] == [256] * 3
    assert all(keys[tree.child(k[0]).child(k[1]).ends[0]] == k for k in keys)
