"""The tree walk against a brute-force walk, and the refresh rules, on small trees built here."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from costlake.operators import dimension as dim_ops
from costlake.operators import hierarchy as tree_ops
from tests.builders import compartments, snapshot

UTC = timezone.utc
AS_OF = datetime(2025, 4, 1, tzinfo=UTC)


def brute_walk(nodes: dict[str, tuple[str | None, str | None]], root: str):
    """Reached: id -> (level, path, chain); unreached: id -> orphan/cycle, by following parents."""
    reached, unreached = {}, {}
    for node in nodes:
        chain, cur, seen = [], node, set()
        outcome = None
        while True:
            if cur == root:
                outcome = "reached"
                chain.append(cur)
                break
            if cur is None or cur not in nodes:
                outcome = "orphan"
                break
            if cur in seen:
                outcome = "cycle"
                break
            seen.add(cur)
            chain.append(cur)
            cur = nodes[cur][0]
        if outcome == "reached":
            chain.reverse()
            path = nodes[root][1]
            for n in chain[1:]:
                path = (path or "") + " / " + (nodes[n][1] or "")
            reached[node] = (len(chain) - 1, path, chain)
        else:
            unreached[node] = outcome
    return reached, unreached


def _random_forest(seed: int, size: int):
    rnd = random.Random(seed)
    ids = ["root"] + [f"n{i}" for i in range(size)]
    nodes = {"root": (rnd.choice([None, "n3"]), "TENANCY_ROOT")}
    for i, node in enumerate(ids[1:], start=1):
        roll = rnd.random()
        if roll < 0.75:
            parent = ids[rnd.randrange(0, i)]
        elif roll < 0.85:
            parent = ids[rnd.randrange(0, len(ids))]
        elif roll < 0.9:
            parent = None
        elif roll < 0.95:
            parent = "ghost"
        else:
            parent = node
        name = None if rnd.random() < 0.05 else f"name{i}"
        nodes[node] = (parent, name)
    return nodes


def _walk(spark, nodes, root="root"):
    dims = compartments(spark, [
        {"compartment_ocid": k, "parent_compartment_ocid": p, "name": n} for k, (p, n) in nodes.items()
    ])
    return tree_ops.walk(dims, root, len(nodes))


def test_walk_matches_brute_force(spark):
    for seed in range(3):
        nodes = _random_forest(seed, 60)
        walked = _walk(spark, nodes)
        want_reached, want_unreached = brute_walk(nodes, "root")
        got = {r.compartment_ocid: (r.hierarchy_level, r.hierarchy_path, list(r.chain)) for r in walked.reached.collect()}
        assert got == {k: (lv, p, c) for k, (lv, p, c) in want_reached.items()}
        assert {r.compartment_ocid: r.status for r in walked.unreached.collect()} == want_unreached


def test_deep_chain_and_cycles(spark):
    nodes = {"root": (None, "R")}
    for i in range(70):
        nodes[f"d{i}"] = ("root" if i == 0 else f"d{i - 1}", f"x{i}")
    nodes.update({"a": ("b", "A"), "b": ("a", "B"), "s": ("s", "S"), "below": ("a", "Below")})
    walked = _walk(spark, nodes)
    got = {r.compartment_ocid: r.hierarchy_level for r in walked.reached.collect()}
    assert got["d69"] == 70 and len(got) == 71
    assert {r.compartment_ocid: r.status for r in walked.unreached.collect()} == {
        "a": "cycle", "b": "cycle", "s": "cycle", "below": "cycle"
    }


def test_null_name_leaves_a_trailing_separator(spark):
    walked = _walk(spark, {"root": (None, "R"), "x": ("root", None), "y": ("x", "Y")})
    got = {r.compartment_ocid: r.hierarchy_path for r in walked.reached.collect()}
    assert got == {"root": "R", "x": "R / ", "y": "R /  / Y"}


def test_subtree_sizes_and_ancestors(spark):
    walked = _walk(spark, {"root": (None, "R"), "a": ("root", "A"), "b": ("a", "B"), "c": ("a", "C"), "z": ("q", "Z")})
    sizes = {r.compartment_ocid: r.descendants for r in tree_ops.subtree_sizes(walked).collect()}
    assert sizes == {"root": 3, "a": 2, "b": 0, "c": 0}
    anc = {(r.compartment_ocid, r.ancestor_ocid): r.distance for r in tree_ops.compartment_ancestors(walked).collect()}
    assert anc[("b", "root")] == 2 and anc[("b", "b")] == 0 and ("z", "z") not in anc


def _refresh(spark, current, snap, as_of=AS_OF):
    new, _ = dim_ops.refreshed_dimension(spark, current, snap, "root", "eu-north-7", as_of, 100)
    return {r.compartment_ocid: r for r in new.collect()}


def test_refresh_rules(spark):
    current = compartments(spark, [
        {"compartment_ocid": "root", "name": "TENANCY_ROOT", "hierarchy_level": 0, "hierarchy_path": "TENANCY_ROOT"},
        {"compartment_ocid": "p", "parent_compartment_ocid": "root", "name": "P", "description": "old"},
        {"compartment_ocid": "c", "parent_compartment_ocid": "p", "name": "C"},
        {"compartment_ocid": "gone", "parent_compartment_ocid": "root", "name": "G", "lifecycle_state": None},
        {"compartment_ocid": "dead", "parent_compartment_ocid": "root", "name": "D", "lifecycle_state": "DELETED"},
        {"compartment_ocid": "orph", "parent_compartment_ocid": "nowhere", "name": "O",
         "hierarchy_level": 5, "hierarchy_path": "stale"},
    ])
    snap = snapshot(spark, [
        {"id": "c", "compartment_id": "p", "name": "C-first"},
        {"id": "c", "compartment_id": "p", "name": "C-last", "description": None},
        {"id": "dead", "compartment_id": "root", "name": "D"},
        {"id": "new", "compartment_id": "c", "name": "N"},
        {"id": "off", "compartment_id": "root", "name": "Off", "is_accessible": 0},
        {"id": "nul", "compartment_id": "root", "name": "Nul", "is_accessible": None},
        {"id": "orph", "compartment_id": "nowhere", "name": "O"},
    ])
    got = _refresh(spark, current, snap)
    assert got["c"].name == "C-last" and got["c"].description is None
    assert got["p"].lifecycle_state == "DELETED" and got["p"].hierarchy_path == "TENANCY_ROOT / P"
    assert got["c"].hierarchy_path == "TENANCY_ROOT / P / C-last" and got["new"].hierarchy_level == 3
    assert got["dead"].lifecycle_state == "ACTIVE"
    assert got["gone"].lifecycle_state is None
    assert "off" not in got and got["nul"].lifecycle_state == "ACTIVE"
    assert got["orph"].hierarchy_path == "stale" and got["orph"].hierarchy_level == 5
    later = datetime(2025, 4, 1, 1, tzinfo=UTC)
    again, _ = dim_ops.refreshed_dimension(spark, current, snap, "root", "eu-north-7", later, 100)
    created = again.where(F.col("compartment_ocid") == "root").select(F.unix_micros("time_created")).first()[0]
    assert created == int(later.timestamp() * 1_000_000)


def test_empty_snapshot_keeps_only_the_root_active(spark):
    current = compartments(spark, [
        {"compartment_ocid": "root", "name": "TENANCY_ROOT"},
        {"compartment_ocid": "a", "parent_compartment_ocid": "root", "name": "A"},
    ])
    got = _refresh(spark, current, snapshot(spark, []))
    assert {k: r.lifecycle_state for k, r in got.items()} == {"root": "ACTIVE", "a": "DELETED"}
    assert got["a"].hierarchy_path == "TENANCY_ROOT / A"


def test_changes_and_duplicates(spark):
    current = compartments(spark, [
        {"compartment_ocid": "root", "name": "TENANCY_ROOT"},
        {"compartment_ocid": "m", "parent_compartment_ocid": "root", "name": "M"},
        {"compartment_ocid": "r", "parent_compartment_ocid": "root", "name": "R"},
        {"compartment_ocid": "g", "parent_compartment_ocid": "root", "name": "G"},
        {"compartment_ocid": "d", "parent_compartment_ocid": "root", "name": "D", "lifecycle_state": "DELETED"},
    ])
    snap = snapshot(spark, [
        {"id": "m", "compartment_id": "r", "name": "M"},
        {"id": "r", "compartment_id": "root", "name": "R2"},
        {"id": "d", "compartment_id": "root", "name": "D"},
        {"id": "n", "compartment_id": "root", "name": "N"},
        {"id": "n", "compartment_id": "root", "name": "N"},
    ])
    flags = {r.compartment_ocid: tuple(r)[1:] for r in dim_ops.compartment_changes(current, snap, "root").collect()}
    assert flags == {
        "m": (False, False, False, True, False),
        "r": (False, False, False, False, True),
        "g": (False, True, False, False, False),
        "d": (False, False, True, False, False),
        "n": (True, False, False, False, False),
    }
    dups = dim_ops.snapshot_duplicates(snap).collect()
    assert [(r.id, r.records, r.differing, r.last_position) for r in dups] == [("n", 2, False, 4)]
    assert dim_ops.latest_records(snap).where(F.col("id") == "n").count() == 1
