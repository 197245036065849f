"""The conversation trie against a plain dictionary of prefixes."""

import hashlib
import random
from collections import defaultdict

from tickforge.llm.prefix_trie import prefix_trie, trie_nodes, conversation_turns

TURNS = "conv_id long, turn long, role string, text string"


def _slow_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, children, ends = defaultdict(set), defaultdict(set), defaultdict(list)
    for conv, own in turns.items():
        path = tuple(turn[2:] for turn in sorted(own))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    digest = lambda convs: hashlib.sha256(",".join(map(str, sorted(convs))).encode()).hexdigest()
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node], saved[node], digest(ends[node]))
        for node, convs in members.items()
    )


def _found(nodes):
    return sorted(tuple(-1 if value is None else value for value in row) for row in nodes.collect())


def test_trie_equals_a_dictionary_of_prefixes(spark):
    """Invented turns from a small vocabulary: many copies, paths that end inside others, one long conversation."""
    rng = random.Random(5)
    rows = []
    for conv in range(600):
        same = conv % 3 == 0
        for turn in range(4 if same else rng.randrange(1, 7)):
            rows.append((conv, turn, "user" if turn % 2 else "assistant", "é" * 5 if same else "ab"[rng.randrange(2)] * rng.randrange(1, 3)))
    rows += [(1000, turn, "user", "long") for turn in range(300)]
    assert _found(prefix_trie(spark.createDataFrame(rows, TURNS))) == _slow_trie(rows)


def test_odd_turns(spark):
    """Null numbers come first, null texts count as empty, repeated rows are turns, role and text don't run together."""
    rows = [
        (1, None, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"),
        (3, 0, None, None), (4, 0, "", ""), (5, 0, "us", "era"), (6, 1, "user", "z"), (6, 1, "user", "a"), (-7, 0, "user", "a"),
    ]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "a")], TURNS).selectExpr("*", "1 AS codes", "2 AS shard")
    assert _found(prefix_trie(turns)) == _slow_trie(rows)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    codes = conversation_turns(spark.createDataFrame([(3, 0, "user", "a")], TURNS))
    empty = spark.createDataFrame([(1, []), (2, [])], "conv_id long, codes array<string>")
    root = trie_nodes(codes.unionByName(empty)).where("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves) == (1, 3, 1, 1)
    assert root.ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert [tuple(row)[:7] for row in trie_nodes(empty).collect()] == [(1, 0, None, 2, 0, 1, 0)]
