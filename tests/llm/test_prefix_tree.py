"""The tree of conversation beginnings against one built in plain Python; the chat turns are made up."""

import hashlib
import random

import pytest

from hirescope.llm import prefix_tree as pt

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int"


def expected(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        todo = [node]
        while todo:
            here = todo.pop()
            yield here
            todo += children.get(here, [])

    out = []
    for node, ids in members.items():
        tree = list(below(node))
        saved = sum((len(members[v]) - 1) * len(v[-1][1].encode()) for v in tree if v)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children.get(node, [])), sum(v not in children for v in tree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[0], r[1]))


def invented():
    rng = random.Random(6)
    rows = []
    for c in range(300):
        shared = rng.choice([0, 1, 2, 4])
        for t in range(rng.choice([1, 2, 4, 6])):
            text = "common %d" % rng.choice([1, 1, 2]) if t < shared else "own words of %d é" % c
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", text))
    rows += [(300, t, "user", "turn %d" % t) for t in range(700)]
    rows += [(301, None, None, "first"), (301, 0, "user", None), (301, 0, "user", None), (302, 0, "", "first"), (302, 1, "user", "b"), (302, 1, "user", "a"), (303, 0, "userco", "mmon 1"), (-7, 0, "user", "common 1")]
    return rows


@pytest.mark.parametrize(("sketch_bits", "hot_share"), [(16, 1 / 20_000), (4, 1 / 20_000), (16, 1 / 20)])
def test_every_beginning_is_a_node(spark, monkeypatch, sketch_bits, hot_share):
    monkeypatch.setattr(pt, "HOT_SHARE", hot_share)
    rows = invented()
    conversations = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations[c] = (*conversations.get(c, ()), (role or "", text or ""))
    conversations |= {900: (), 901: ()}
    df = spark.createDataFrame([(*r, 5) for r in rows] + [(None, 0, "user", "x", 5)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*list(conversations)[:5], 900, 901, 901, None]], "conv_id bigint")
    found = pt.prefix_tree(df, ids, sketch_bits=sketch_bits).collect()
    got = sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found), key=lambda r: (r[0], r[1]))
    assert got == expected(conversations)


def test_no_conversations(spark):
    assert pt.prefix_tree(spark.createDataFrame([], SCHEMA), sketch_bits=10).collect() == []
