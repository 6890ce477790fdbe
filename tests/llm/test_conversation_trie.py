"""The prefix trie against a plain dictionary of all beginnings. The turns are made up for the test."""

import hashlib
import random

from panelcast.llm.conversation_trie import conversation_trie, list_ranks


def brute_force(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_matches_brute_force(spark):
    rng = random.Random(1)
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "né", ""])) for _ in range(rng.randrange(6))] for c in range(60)}
    conversations[60] = [("user", "hi")] * 40
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "lost", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in conversation_trie(spark, turns, ids).collect()), key=str) == brute_force(conversations)


def test_empty_and_unnumbered_turns(spark):
    turns = spark.createDataFrame([(7, None, "user", "first"), (7, 0, "bot", "second"), (7, 0, "bot", "second")],
                                  "conv_id long, turn long, role string, text string")
    got = sorted((r["depth"], r["saved_tokens"]) for r in conversation_trie(spark, turns).collect())
    assert got == [(0, 0), (1, 0), (2, 0), (3, 0)]
    assert conversation_trie(spark, turns.limit(0)).count() == 0


def test_list_ranks(spark):
    order = list(range(500))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:] + [None])), "arc long, next long")
    assert {r["arc"]: r["after"] for r in list_ranks(spark, links).collect()} == {a: 499 - i for i, a in enumerate(order)}
