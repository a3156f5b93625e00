"""Ranked search, vector groups and manifests against brute force, on made-up rows."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from costlake.llm import lexical_search, manifest, queries, vector_copies
from costlake.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, tree string"


def made_up_documents(n=300, seed=5):
    """Random prose with repeated texts, null and empty ones, and terms of letters beyond ASCII."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ09", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda: "".join(rng.choice(words).title() + rng.choice(" -,\n_") for _ in range(rng.randint(1, 80)))
    texts = [text() for _ in range(n)]
    texts[7:12] = [texts[3]] * 5
    texts[20], texts[21], texts[22], texts[23] = None, "", " -- ", "é " * 20_000
    sources = [None, "b", "ä", "B", ""]
    return [(i * 3 + 1, t, "xx", sources[0 if i == 5 else 1 + i % 7 % 4], len(t or ""), 0.5, "t") for i, t in enumerate(texts)]


def terms_of(text):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def ranked_by_hand(docs, items, k):
    counted = [(row[0], Counter(terms_of(row[1]))) for row in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    out = []
    for item, text in items:
        found = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            score = 0
            for term in set(terms_of(text)):
                holding = sum(1 for _, other in counted if term in other)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 20 * m))
            if score > 0:
                found.append((-score, doc_id))
        out += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("width, per_pass", [(64, 3), (2048, 1000)])
def test_search_equals_scoring_every_document(spark, width, per_pass):
    docs = made_up_documents()
    items = [(1, docs[3][1]), (2, docs[40][1][:60]), (3, None), (4, "nowhere!"), (5, "é É"), (None, docs[50][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(spark.createDataFrame(docs, DOCUMENTS).repartition(5), table, 10, width, per_pass)
    assert sorted(map(tuple, got.collect()), key=repr) == ranked_by_hand(docs, items, 10)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(none, items).collect() == []
    assert lexical_search.search(spark.createDataFrame(made_up_documents(30), DOCUMENTS), items.limit(0)).collect() == []


def made_up_vectors():
    """Vectors alone, at every cosine around the limit, in tight groups, repeated, and unusable."""
    rng = np.random.default_rng(2)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    rows = list(unit(rng.normal(size=(500, 32))))
    for i in range(400):
        side = rng.normal(size=32)
        side = unit(side - side @ rows[i] * rows[i])
        cosine = rng.uniform(0.93, 0.999)
        rows.append(3 * (cosine * rows[i] + math.sqrt(1 - cosine**2) * side))
    rows += list(unit(rows[0] + rng.normal(size=(300, 32)) * 0.02)) + [rows[1]] * 40
    values = [[float(x) for x in np.float32(r)] for r in rows]
    values += [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [0.0] * 31]
    return [(5000 - i, v, i % 3, 0.5) for i, v in enumerate(values)]


@pytest.mark.parametrize("block_members", [8192, 60])
def test_vector_links_equal_comparing_all_pairs(spark, block_members):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, links double")
    got = {r.vec_id: r for r in vector_copies.near_vectors(table, 0.95, block_members).collect()}
    assert len(got) == len(rows)
    usable = len(rows) - 6
    x = np.array([v for _, v, _, _ in rows[:usable]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    found = np.array([got[5000 - i].n_links for i in range(usable)])
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.98 * linked.sum()
    for i in range(usable, len(rows)):
        assert (got[5000 - i].n_links, got[5000 - i].component_id, got[5000 - i].kept) == (0, 5000 - i, True)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert len({got[5000 - i].component_id for i in [1, *range(1200, 1240)]}) == 1
    assert len({got[5000 - i].component_id for i in range(900, 1200)}) == 1


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_copies.near_vectors(none).collect() == []


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def tree_by_hand(nodes):
    """The root, and for every node its siblings by level as (left, right)."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i in range(len(run)):
                for member in groups[at + i]:
                    paths[member].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(h(*run))
            merged.append(sum(groups[at : at + 16], []))
        nodes, groups = above, merged
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 15, 16, 17, 256, 257, 4095, 4096])
def test_growing_tree_equals_building_level_by_level(n):
    tree = manifest.GrowingTree()
    nodes = [h(str(i)) for i in range(n)]
    for node in nodes:
        tree.append(node)
    root, paths = tree_by_hand(nodes)
    assert tree.close(whole=True) == root and tree.witnesses == paths


def manifest_by_hand(docs):
    by_source = {}
    for row in sorted(docs, key=lambda r: r[0]):
        by_source.setdefault(row[3], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree_by_hand([leaf(r) for r in by_source[name]]) for name in names}
    root, tops = tree_by_hand([trees[name][0] for name in names])
    out = {}
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for row, path in zip(by_source[name], paths):
            out[row[0]] = (leaf(row), subroot, root, path + top)
    return out


def test_manifest_of_tampered_documents(spark):
    docs = made_up_documents()
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in queries.prove_documents(spark, folder).collect()}
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    want = manifest_by_hand(docs)
    assert got.keys() == want.keys()
    for row in docs:
        own, subroot, root, path = want[row[0]]
        now = list(row)
        if crc32(str(row[0]).encode()) % 5 == 0 and row[1]:
            now[1] = row[1].translate(lower)
        folded = leaf(now)
        for left, right in path:
            folded = h(left, folded, right)
        proof = h(*(a + b for a, b in path))
        assert tuple(got[row[0]]) == (row[0], own, subroot, root, proof, folded, folded == root)
    assert 0 < sum(not r.verified for r in got.values()) < 100


def test_appending_in_steps_gives_the_same_manifest(spark):
    """Appends that reopen a block, fill one and start the next end where a single append does."""
    rows = [(i, f"text {i}", None, "large" if i % 10 else f"small {i % 3}", i) for i in range(9000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    steps = manifest.DatasetManifest(spark, scratch_path(spark, "manifest"))
    for low, high in ((0, 9), (9, 4000), (4000, 9000)):
        root = steps.append(table.where(f"doc_id >= {low} AND doc_id < {high}"))
    want = manifest_by_hand(rows)
    assert root == want[0][2]
    got = {r.doc_id: r for r in steps.verify(table.where("doc_id != 17")).collect()}
    assert got.keys() == want.keys()
    for i in (0, 1, 8, 10, 4095, 4551, 8999):
        assert (got[i].leaf, got[i].subroot, [tuple(s) for s in got[i].witness]) == (want[i][0], want[i][1], want[i][3])
    assert [i for i, r in got.items() if not r.verified] == [17] and got[17].found is None
    with pytest.raises(ValueError):
        steps.append(table.limit(1))


def test_manifest_of_no_documents_and_of_repeated_rows(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    empty = manifest.DatasetManifest(spark, scratch_path(spark, "manifest"))
    assert empty.append(none) == h() and empty.verify(none).collect() == []
    docs = made_up_documents(30)
    table = spark.createDataFrame([*docs, docs[0], docs[0]], DOCUMENTS)
    repeated = manifest.DatasetManifest(spark, scratch_path(spark, "manifest"))
    repeated.append(table)
    assert [r.verified for r in repeated.verify(table).collect()] == [True] * 32
