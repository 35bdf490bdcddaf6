"""The trie against one built from whole prefixes in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from basketlab.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int, parent string"


def plain(conversations):
    """A row for each prefix, found by comparing whole prefixes."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for n in range(len(turns) + 1):
            members[turns[:n]].add(conv)
            if n:
                children[turns[:n - 1]].add(turns[:n])
        ends[turns].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def found(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_bytes, r.ends_sha256) for r in df.collect())


@pytest.mark.parametrize(("shares", "queued"), [(256, 200_000), (5, 3), (1000, 0)])
def test_trie_equals_plain_prefixes(spark, monkeypatch, shares, queued):
    monkeypatch.setattr(prefix_trie, "SHARES", shares)
    monkeypatch.setattr(prefix_trie, "QUEUED", queued)
    draw = random.Random(7)
    rows, conversations = [], {}
    for conv in [*range(-3, 150), 10**12]:  # made-up turns
        turns = [(draw.choice(["user", "", "bot"]), draw.choice(["é", "hello", ""])) for _ in range(draw.randrange(1, 7))]
        turns = [("user", "the common start")] * (conv % 3 > 0) + turns
        conversations[conv] = tuple(turns)
        numbers = [None, *range(len(turns) - 1)]
        rows += [(conv, n, r or None, t or None, "x", 1, "y") for n, (r, t) in zip(numbers, turns, strict=True)]
    conversations |= {200: (), 201: (("a", "b"),) * 400, 202: (("a", "b"),) * 399}
    rows += [(c, n, "a", "b", "", 0, "") for c in (201, 202) for n in range(len(conversations[c]))]
    rows.append((None, 1, "user", "of no conversation", "", 0, ""))
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(200,), (201,), (None,)], "conv_id long")
    assert found(prefix_trie.trie(df, silent)) == plain(conversations)


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, 0, "a", "b", "", 0, "")] * 3 + [(2, 5, "a", "b", "", 0, "")], SCHEMA)
    assert found(prefix_trie.trie(df)) == plain({1: (("a", "b"),) * 3, 2: (("a", "b"),)})
    assert prefix_trie.trie(df.limit(0)).count() == 0


def test_queue_keeps_order_across_runs():
    queue, draw = prefix_trie.SpillingQueue(5), random.Random(8)
    entries = [(draw.randrange(50), i) for i in range(3000)]
    for entry in entries:
        queue.push(entry)
    out = []
    while (first := queue.first()) is not None:
        out.append(queue.pop())
        assert out[-1] == first
    assert out == sorted(entries)
