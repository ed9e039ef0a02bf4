"""The tree of conversation starts against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from quire.llm.prefix_tree import member_digests, prefix_tree

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> tuple[set, set]:
    members, children, ends = defaultdict(list), defaultdict(set), set()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            start = tuple(turns[:depth])
            members[start].append(conv_id)
            if depth:
                children[start[:-1]].add(start)
        ends.add((members[tuple(turns)][0], len(turns), conv_id))
    nodes, below = set(), {}
    for start in sorted(members, key=len, reverse=True):
        words = len(start[-1][1].split()) if start else 0
        leaves = sum(below[child][0] for child in children[start]) or 1
        saved = (len(members[start]) - 1) * words + sum(below[child][1] for child in children[start])
        below[start] = leaves, saved
        parent = members[start[:-1]][0] if start else None
        nodes.add((members[start][0], len(start), parent, len(members[start]), len(children[start]), leaves, saved))
    return nodes, ends


def test_tree_equals_a_plain_one(spark):
    order = random.Random(3)
    conversations = {-3: [], 900: []}
    # Made-up turns. Conversations copy a part of an earlier one, so that groups part inside blocks and at their ends.
    for conv_id in range(0, 120, 2):
        earlier = conversations[order.choice(sorted(conversations))]
        kept = earlier[:order.choice([0, 3, 7, 8, 9, 16, 40])]
        conversations[conv_id] = kept + [(order.choice(["user", ""]), order.choice(["", "a", "b c"]))
                                         for _ in range(order.choice([0, 0, 1, 8, 20]))]
    # A chain in which each conversation parts from the one before it a turn later.
    for i in range(30):
        conversations[1000 + i] = [("user", "same")] * i + [("user", f"other {i}")]
    rows = [(conv_id, turn * 700, role or None, text or None, "x") for conv_id, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    order.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, depth string")
    tree = prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    nodes, ends = plain_tree(conversations)
    found = [tuple(row) for row in tree.nodes.select(*NODE).collect()]
    assert len(found) == len(nodes) and set(found) == nodes
    assert {tuple(row) for row in tree.ends.select("conv_id", "depth", "member").collect()} == ends
    lists = defaultdict(list)
    for conv_id, depth, member in sorted(ends):
        lists[conv_id, depth].append(str(member))
    assert {(row.conv_id, row.depth): row.ends_sha256 for row in member_digests(tree.ends).collect()} == {
        node: hashlib.sha256(",".join(ids).encode()).hexdigest() for node, ids in lists.items()}


def test_no_conversation_and_one_conversation(spark):
    turns = spark.createDataFrame([(5, None, "user", "one two"), (5, 0, None, None)],
                                  "conv_id long, turn int, role string, text string")
    assert prefix_tree(turns.where("false")).nodes.isEmpty()
    found = {tuple(row) for row in prefix_tree(turns).nodes.select(*NODE).collect()}
    assert found == {(5, 0, None, 1, 1, 1, 0), (5, 1, 5, 1, 1, 1, 0), (5, 2, 5, 1, 0, 1, 0)}
