"""Check graph and edit-distance operators against brute-force reference implementations.

Both the in-task and the join-based execution paths are covered.
"""

import math
import random
from collections import Counter, defaultdict

import pytest

from cohortgate.jobs import linkage
from cohortgate.operators import graph, near_ids, tangles
from cohortgate.operators.graph import TASK_EDGES
from tests.support import row_multiset, connect_duckdb, make_df

CONSENT_SCHEMA = "consent_id long, patientid string, trialno string, outstanding_consent_query boolean"


def _make_identity_graph(chain_length):
    """Build consent and biobank rows that form an identifier graph.

    The graph has a chain of ``chain_length`` patient IDs linked by off-by-one pairs, a hub,
    a dense component, isolated IDs and duplicate rows.
    """
    rng = random.Random(chain_length)
    pairs = [
        (f"c{n:04d}", f"c{n + offset:04d}")
        for n in range(chain_length)
        for offset in (0, 1)
    ]
    pairs += [
        (f"h{n}", trialno) for n in range(15) for trialno in ("000-0000", f"h{n}")
    ]
    pairs += [
        (rng.choice("aé😀￮:"), rng.choice(["", "x", "y", "a"])) for _ in range(25)
    ]
    pairs += [
        (None, "lone"),
        ("lone", None),
        (None, None),
        ("h3", None),
        ("one", "one"),
    ]
    queried_pairs = [
        pairs[0],
        ("h3", None),
        ("h9", "h9"),
        (None, "lone"),
        ("one", "one"),
    ]
    consent = [(50 - n, *pair, True) for n, pair in enumerate(queried_pairs)]
    consent += [
        (100 + n, *pair, None)
        for n, pair in enumerate(rng.sample(pairs[2 * chain_length :], 20))
    ]
    return consent, [(*pair, f"book{n % 3}") for n, pair in enumerate(pairs)]


def _nodes(patientid, trialno):
    candidates = (("patientid", patientid), ("trialno", trialno))
    return [node for node in candidates if node[1] is not None]


def _build_adjacency(consent, biobank):
    adjacency = defaultdict(set)
    for pair in [row[1:3] for row in consent] + [row[:2] for row in biobank]:
        for node in _nodes(*pair):
            adjacency[node].update(_nodes(*pair))
    return adjacency


def _shortest_distances(adjacency, source_nodes):
    distances = dict.fromkeys(source_nodes, 0)
    queue = list(source_nodes)
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def expected_clusters(consent, biobank):
    adjacency = _build_adjacency(consent, biobank)
    rows = {}
    for node in adjacency:
        if node not in rows:
            members = _shortest_distances(adjacency, [node])
            kind_counts = Counter(kind for kind, _ in members)
            cluster_summary = (
                min(map(":".join, members)),
                kind_counts["patientid"],
                kind_counts["trialno"],
            )
            rows.update(
                {
                    member: (*member, *cluster_summary, max(kind_counts.values()) > 1)
                    for member in members
                }
            )
    return list(rows.values())


def expected_reach(consent, biobank):
    adjacency = _build_adjacency(consent, biobank)
    nearest_by_node = {}
    for consent_id, patientid, trialno, has_open_query in consent:
        source_nodes = _nodes(patientid, trialno) if has_open_query else []
        for node, hops in _shortest_distances(adjacency, source_nodes).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, consent_id)), (hops, consent_id)
            )
    return [(*node, *nearest) for node, nearest in nearest_by_node.items()]


def expected_crosswalk(consent, biobank):
    consent_counts = Counter(row[1:3] for row in consent)
    support = consent_counts + Counter(row[:2] for row in set(biobank))
    matched_nodes, rows = set(), []
    for pair in sorted(
        (p for p in support if None not in p), key=lambda p: (-support[p], p)
    ):
        if matched_nodes.isdisjoint(_nodes(*pair)):
            matched_nodes.update(_nodes(*pair))
            rows.append((*pair, support[pair], pair in consent_counts))
    return rows


REFERENCE_IMPLEMENTATIONS = {
    "identity_clusters": expected_clusters,
    "consent_query_reach": expected_reach,
    "one_to_one_crosswalk": expected_crosswalk,
}


@pytest.mark.parametrize(
    "chain, task_edges",
    [(1500, TASK_EDGES), (4, 6)],
    ids=["long chain in tasks", "by joins"],
)
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_graph_operator_matches_brute_force(spark, name, chain, task_edges):
    consent, biobank = _make_identity_graph(chain)
    result_df = getattr(tangles, name)(
        make_df(spark, CONSENT_SCHEMA, consent),
        make_df(spark, "biobank_manifest", biobank),
        task_edges,
    )
    assert row_multiset(result_df) == row_multiset(
        REFERENCE_IMPLEMENTATIONS[name](consent, biobank)
    )


@pytest.mark.parametrize("name", ["consent_query_reach", "one_to_one_crosswalk"])
def test_chain_exceeding_task_limit_converges_in_logarithmic_passes(
    spark, monkeypatch, name
):
    passes = []
    original_materialize = graph.materialize_counted
    monkeypatch.setattr(
        graph,
        "materialize_counted",
        lambda *args: passes.append(1) or original_materialize(*args),
    )
    consent, biobank = _make_identity_graph(1500)
    result_df = getattr(tangles, name)(
        make_df(spark, CONSENT_SCHEMA, consent),
        make_df(spark, "biobank_manifest", biobank),
        task_edges=100,
    )
    assert row_multiset(result_df) == row_multiset(
        REFERENCE_IMPLEMENTATIONS[name](consent, biobank)
    )
    assert len(passes) < 3 * math.log2(3000)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_brute_force(spark, awkward_dir, name):
    conn = connect_duckdb(awkward_dir)
    consent = conn.sql(
        "SELECT consent_id, patientid, trialno, outstanding_consent_query FROM consent_manifest"
    ).fetchall()
    expected = REFERENCE_IMPLEMENTATIONS[name](
        consent, conn.sql("FROM biobank_manifest").fetchall()
    )
    assert row_multiset(getattr(linkage, name)(spark, awkward_dir)) == row_multiset(
        expected
    )


def _edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        _edit_distance(a[1:], b) + 1,
        _edit_distance(a, b[1:]) + 1,
        _edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_fuzzy_match_returns_exactly_the_pairs_within_one_edit(spark):
    rng = random.Random(3)
    left_ids, right_ids = (
        {"".join(rng.choices("aA1 é😀", k=rng.randint(0, 4))) for _ in range(90)}
        for _ in "lr"
    )
    distances = [
        (a, b, _edit_distance(a.strip().replace("a", "A"), b.strip().replace("a", "A")))
        for a in left_ids
        for b in right_ids
    ]
    matches_df = near_ids.fuzzy_match_ids(
        make_df(
            spark, "x string", [(value,) for value in [*left_ids, *left_ids, None]]
        ),
        "x",
        make_df(spark, "y string", [(value,) for value in [*right_ids, None]]),
        "y",
    )
    assert row_multiset(matches_df) == row_multiset(
        [row for row in distances if row[2] <= 1]
    )
