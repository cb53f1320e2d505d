"""Graph analysis of identifiers linked by conflicting id pairs.

Each consent form and biobank row is an edge between a patient id and a trial number. A typo, a
shared placeholder or a column shifted by one row can merge several people into one connected
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.operators.graph import (
    TASK_EDGES,
    compute_source_distances,
    greedy_matching,
    with_components,
)
from cohortgate.operators.joins import aggregate_by_key
from cohortgate.operators.tablesets import union_by_name

# Node ids have the format "<id_kind>:<id_value>".
_PATIENT = "'patientid:' || patientid"
_NUMBER = "'trialno:' || trialno"
_KIND = "substring_index(node, ':', 1) AS id_kind"


def _value(node: str, name: str = "id_value") -> str:
    return f"substr({node}, instr({node}, ':') + 1) AS {name}"


def _build_identifier_edges(consent: DataFrame, biobank: DataFrame) -> DataFrame:
    """Convert the rows of both sources to edges. A row with one identifier becomes a self-loop."""
    return (
        union_by_name([consent, biobank])
        .filter("patientid IS NOT NULL OR trialno IS NOT NULL")
        .selectExpr(
            "*",
            f"coalesce({_PATIENT}, {_NUMBER}) AS a",
            f"coalesce({_NUMBER}, {_PATIENT}) AS b",
        )
    )


def identity_clusters(
    consent: DataFrame, biobank: DataFrame, task_edges: int = TASK_EDGES
) -> DataFrame:
    """Assign each identifier to a cluster, flagged ``tangled`` if it has multiple ids of a kind."""
    edges = with_components(
        _build_identifier_edges(consent, biobank).select("a", "b").distinct(),
        task_edges,
    )
    nodes = edges.selectExpr("explode(array(a, b)) AS node", "component").distinct()
    nodes = nodes.filter("component IS NOT NULL").selectExpr("*", _KIND)
    clusters = aggregate_by_key(
        nodes,
        "component",
        F.min("node").alias("cluster_id"),
        F.expr("count_if(id_kind = 'patientid') AS n_patientids"),
        F.expr("count_if(id_kind = 'trialno') AS n_trialnos"),
    )
    return nodes.join(clusters, "component").selectExpr(
        "id_kind",
        _value("node"),
        "cluster_id",
        "n_patientids",
        "n_trialnos",
        "n_patientids > 1 OR n_trialnos > 1 AS tangled",
    )


def consent_query_reach(
    consent: DataFrame, biobank: DataFrame, task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return identifiers reachable from an open consent query, with hop count and source form."""
    edges = (
        _build_identifier_edges(consent, biobank)
        .groupBy("a", "b")
        .agg(
            F.expr("min(consent_id) FILTER (WHERE outstanding_consent_query) AS source")
        )
    )
    return compute_source_distances(edges, task_edges).selectExpr(
        _KIND, _value("node"), "hops", "source AS consent_id"
    )


def one_to_one_crosswalk(
    consent: DataFrame, biobank: DataFrame, task_edges: int = TASK_EDGES
) -> DataFrame:
    """Greedily match patient ids to trial numbers one-to-one, in descending order of support.

    A pair's ``support`` is the number of consent forms plus biobank workbooks that contain it.
    """
    edges = (
        _build_identifier_edges(consent, biobank)
        .filter("a <> b")
        .groupBy("a", "b")
        .agg(
            F.expr("count(consent_id) + count(DISTINCT origin) AS weight"),
            F.expr("count(consent_id) > 0 AS in_consent"),
        )
    )
    return greedy_matching(edges, task_edges).selectExpr(
        _value("a", "patientid"),
        _value("b", "trialno"),
        "weight AS support",
        "in_consent",
    )
