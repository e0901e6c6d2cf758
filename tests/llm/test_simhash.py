import random
import string

import numpy as np
import xxhash

from tests.llm.rows import documents, texts
from viewcast.llm.components import smallest_reachable
from viewcast.llm.simhash import link_within, near_duplicates


def bits_of(text):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = (text or "").translate(lower).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, near):
    """Smallest position reachable from each, by spreading labels until nothing changes."""
    label = list(range(len(prints)))
    while True:
        new = [min(label[j] for j in range(len(prints)) if near(prints[i], prints[j])) for i in range(len(prints))]
        if new == label:
            return label
        label = new


def test_groups_match_all_pairs(spark):
    own = texts(90)
    rows = [(i * 2, t, "s") for i, t in enumerate(own)]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, rows, ("fingerprint", "root", "node")), shard_rows=8).collect()}
    prints = [bits_of(t) for t in own]
    roots = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    for i, p in enumerate(prints):
        assert (got[i * 2].fingerprint, got[i * 2].component_id) == (f"{p:016x}", roots[i] * 2)


def test_tree_finds_every_near_pair():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2**63, 60).astype(np.uint64)
    prints = seeds[rng.integers(0, 60, 900)]
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    prints = np.unique(prints)
    found = link_within(prints, np.ones(len(prints), dtype=bool), 3, leaf=16)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.arange(len(prints))
    while not ((new := np.array([label[n].min() for n in near])) == label).all():
        label = new
    assert (found == label).all()


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(1, 2), (2, 3), (3, 1), (9, 9), (1, 2)]
    rng.shuffle(links)
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 230)}, 2: 1, 3: 1}


def test_components_of_randomly_numbered_graphs(spark):
    rng = random.Random(8)
    graphs = [[(1, 5), (5, 3), (3, 6), (6, 2)]]  # after one round, node 3 hangs on two roots
    for n in (8, 30, 60):
        graphs.append([(rng.randrange(n), rng.randrange(n)) for _ in range(n * 3 // 4)])
    for links in graphs:
        root = {n: n for link in links for n in link}
        for _ in root:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        got = sorted(map(tuple, smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()))
        assert got == sorted((n, r) for n, r in root.items() if n != r)


def test_repeated_rows_and_empty_table(spark):
    rows = [(5, "a b c d", "s"), (5, "a b c d", "s"), (3, "a b c d", "s"), (None, None, None)]
    assert sorted((r.component_id or 0) for r in near_duplicates(documents(spark, rows)).collect()) == [0, 3, 3, 3]
    assert near_duplicates(documents(spark, [])).count() == 0
