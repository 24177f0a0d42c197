"""Prefix trees, clusters and byte-level BPE against plain loops and the public library, on made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from math import floor, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import byte_pairs, centroids, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, conv_id_2 string"


def expected_nodes(conversations):
    """Every opening of every conversation, by a dictionary of prefixes."""
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    rows = []
    for node, of in members.items():
        ends = ",".join(str(k) for k in sorted(of) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(of), len(node), parent, len(of), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows)


@pytest.mark.parametrize("batch", [3, 10000])
def test_prefix_tree_equals_a_dictionary_of_prefixes(spark, batch):
    # Made-up chats: many equal ones, shared openings, one of 300 turns, NULL texts, keys below zero.
    rng = np.random.default_rng(5)
    conversations = {k: [("user", "same"), ("assistant", "answer of words")] for k in range(-20, 40)}
    conversations |= {k: [(["user", "assistant"][i % 2], "w " * int(rng.integers(0, 3))) for i in range(rng.integers(1, 6))] for k in range(40, 120)}
    conversations |= {200: [("user", "again")] * 300, 201: [("user", "again")] * 299 + [("user", "other")], 202: []}
    rows = [(k, i if i else None, r, t or None, "x") for k, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no key", "x")], TURNS)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = prefix_trie.build(turns, spark.createDataFrame([(202,)], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got)) == expected_nodes(conversations)


def test_prefix_tree_of_nothing_and_of_conversations_without_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.build(empty).collect() == []
    only = prefix_trie.build(empty, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert list(map(tuple, only)) == expected_nodes({3: [], 4: []})


def plain_clusters(points, k, rounds, scale):
    data = np.array([[floor(scale * v) for v in x] for _, x in points])
    order = sorted(range(len(points)), key=lambda i: (hashlib.sha256(f"2:{points[i][0]}".encode()).hexdigest(), data[i].tolist()))
    means = data[order[:k]].copy()
    for last in [False] * rounds + [True]:
        away = ((data[:, None] - means[None]) ** 2).sum(2)
        nearest = away.argmin(1)
        for c in set(nearest.tolist()) if not last else ():
            means[c] = data[nearest == c].sum(0) // (nearest == c).sum()
    return sorted((key, int(c), int(d)) for (key, _), c, d in zip(points, nearest, away.min(1))), means.tolist()


def test_clusters_equal_a_plain_loop(spark):
    rng = np.random.default_rng(11)
    points = [(i, [float(v) for v in rng.normal(i % 3, 0.5, 4)]) for i in range(150)]
    points += [(i, [1.0, -0.25, 0.0, 3.5]) for i in range(150, 260)] + [(7, [0.0, 0.0, 0.0, 0.0])] * 2
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [nan, 0.0, 0.0, 0.0]), (904, [1e300, 0.0, 0.0, 0.0]), (905, [float("inf")] * 4)]
    assert not all(x and all(v is not None and isfinite(v) for v in x) for _, x in odd[:4])
    df = spark.createDataFrame([(i, x, -1) for i, x in points + odd], "vec_id long, embedding array<double>, cluster int")
    for k in (6, 1000):
        found = centroids.cluster(df, k=k, rounds=4, dims=4)
        rows, means = plain_clusters(points, k, 4, 256)
        assert sorted(map(tuple, found.assigned.select("vec_id", "cluster", "distance").collect())) == rows
        described = {r.cluster: r for r in found.centroids.collect()}
        assert [described[c].centroid for c in range(len(means))] == means
        assert sum(r.inertia for r in described.values()) == sum(d for _, _, d in rows)
    assert centroids.cluster(df.where("vec_id > 899"), dims=4).assigned.collect() == []


def test_byte_pairs_are_those_of_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import tiktoken

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    ranks = {token: i for i, token in enumerate(byte_pairs.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Invented words, pieces longer than those that are merged together, and a text larger than a block.
    words = ["zqx" * n for n in range(1, 40)] + ["é" * 70, "日本語" * 50, " " * 200, "<|endoftext|>", "it's 12345\n\n", "\x1c\x85　a"]
    texts = [None, "", *words, "".join(words) * 700, *words]
    df = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    assert len(texts[-len(words) - 1].encode()) > byte_pairs.BLOCK_BYTES
    for row in byte_pairs.decode(byte_pairs.encode(df, path), path).collect():
        assert row.ids == library.encode_ordinary(row.text or "") and row.bytes == (row.text or "").encode()
    assert byte_pairs.encode(df.limit(0), path).collect() == []
