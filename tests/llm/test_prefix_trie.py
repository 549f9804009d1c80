"""The conversation trie against one built turn by turn."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from playpulse.llm import graphs, prefix_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def model(rows):
    """Every node of the rebuilt conversations, from plain dictionaries."""
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: [t[2:] for t in sorted(turns)] for conv, turns in talks.items()}
    members = defaultdict(list)
    for conv in sorted(talks):
        kept = zlib.crc32(str(conv).encode()) % 6
        turns = tuple(talks.get(conv - conv % 100, [])[:kept] + talks[conv][kept:])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, depth == len(turns)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return {(found[0][0], len(node)): (members[node[:-1]][0][0] if node else None, len(found), children[node], leaves[node],
                                       saved[node], hashlib.sha256(",".join(str(c) for c, end in found if end).encode()).hexdigest())
            for node, found in members.items()}


def trie(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/conversations.parquet")
    found = queries.conversation_prefixes(spark, str(tmp_path))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                             "ends_sha256"]
    rows = found.collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trie_of_stored_conversations(spark, tables_root, scale):
    path = f"{tables_root}/{scale}"
    rows = spark.read.parquet(f"{path}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in queries.conversation_prefixes(spark, path).collect()} == model(rows)


def test_trie_of_odd_rows(spark, tmp_path, monkeypatch):
    # Made-up turns of few letters, so that conversations nest deeply; one is long, and ties and repeats occur.
    draw = random.Random(3)
    rows = [(draw.choice([0, 100, draw.randrange(400), None]), draw.choice([None, *range(9)]), draw.choice(["user", None]),
             draw.choice(["a", "b", "", None, "é𝄞"])) for _ in range(900)]
    rows += [(7, k, "user", "a" * (k % 3)) for k in range(300)] + rows[:40]
    monkeypatch.setattr(prefix_trie, "running_sums", lambda *args: graphs.running_sums(*args, block=16))
    assert trie(spark, tmp_path, rows) == model(rows)


def test_colliding_hashes_are_noticed(spark, tmp_path, monkeypatch):
    # Made-up turns. The first seed gives unlike turns equal hashes, the second gives all sequences equal fingerprints.
    rows = [(conv, turn, "user", "x" * (conv * turn % 17)) for conv in range(4) for turn in range(5, 12)]
    find, prime, new = prefix_trie.find_nodes, prefix_trie.PRIME, prefix_trie.Shift.__init__
    failed = []

    def find_with_bad_seeds(*args):
        seed = args[-1]
        monkeypatch.setattr(prefix_trie, "PRIME", prime if seed else 3)
        monkeypatch.setattr(prefix_trie.Shift, "__init__", new if seed > 1 else lambda shift, _: setattr(shift, "bases", [0, 0]))
        found = find(*args)
        failed.append(found is None)
        return found

    monkeypatch.setattr(prefix_trie, "find_nodes", find_with_bad_seeds)
    assert trie(spark, tmp_path, rows) == model(rows) and failed == [True, True, False]


def test_no_conversations(spark, tmp_path):
    assert trie(spark, tmp_path, []) == {} and trie(spark, tmp_path, [(None, 1, "user", "a")]) == {}
