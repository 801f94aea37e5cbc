"""Trie nodes against a dictionary of all prefixes. All turns are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tallyframe.llm.prefix_trie import branched, hashed_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_nodes(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    whole = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole[c] = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    kids = defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)

    def below(node):
        leaves, saved = (0, 0) if kids[node] else (1, 0)
        for kid in kids[node]:
            more = below(kid)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)

    found = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if whole[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(convs), len(node), parent, len(convs), len(kids[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def nodes(spark, rows):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    trie = prefix_trie(branched(hashed_turns(spark.createDataFrame(rows, SCHEMA))))
    return sorted((tuple(r) for r in trie.select(columns).collect()), key=str)


@pytest.fixture(params=[1, 3, 40])
def parts(spark, request):
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    for k, v in keep.items():
        spark.conf.set(k, v)


def test_equals_all_prefixes(spark, parts):
    rng = random.Random(4)
    rows = []
    for conv in range(400):  # few texts, so many conversations share turns, and some are equal
        for turn in range(rng.choice([0, 1, 2, 3, 5, 12])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "hi", "é", None])))
    rows += [(1000 + i, t, "user", f"same {t}") for i in range(0, 500, 5) for t in range(10)]  # one large group
    assert nodes(spark, rows) == brute_nodes(rows)


def test_odd_rows(spark):
    assert nodes(spark, []) == []
    rows = [(3, None, "user", "first"), (3, 0, "user", "second"), (3, 0, "user", "second"), (7, 5, None, None), (8, 1, "", ""), (None, 1, "user", "x")]
    assert nodes(spark, rows) == brute_nodes([r for r in rows if r[0] is not None])
