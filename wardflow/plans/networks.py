"""Graph analytics: patient entity resolution and patient flow between doctors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardflow.functions.text import stripped_sql
from wardflow.operators.graph import connected_components, page_rank
from wardflow.operators.joins import lookup
from wardflow.operators.ordering import consecutive_pairs
from wardflow.plans.marts import COMPLETED
from wardflow.sources.dataset import Tables

PHONE_DIGITS = "nullif(regexp_replace(contact_no, '[^0-9]+', ''), '')"


def patient_identity_clusters(silver: Tables) -> DataFrame:
    """Cluster patient records that match, directly or transitively, on any two of name, birth date and phone.

    Each record is linked to the lowest ID with the same match key. This gives the same connected components as
    pairwise links with one edge per record and key, even when many records share a placeholder value.
    """
    patients_df = silver["patients"]
    normalized_df = patients_df.selectExpr(
        "patient_id",
        f"nullif(lower({stripped_sql('name')}), '') AS name",
        "dob",
        f"{PHONE_DIGITS} AS phone",
    )
    # The name goes last and the other fields never contain the '|' delimiter, so match keys cannot collide.
    match_keys_df = normalized_df.selectExpr(
        "patient_id",
        "posexplode(array(dob || '|' || name, phone || '|' || name, dob || '|' || phone)) AS (kind, key)",
    ).filter("key IS NOT NULL")
    groups_df = match_keys_df.groupBy("kind", "key").agg(
        expr("min(patient_id) AS first_id"), expr("count(*) AS records")
    )
    matches_df = lookup(
        match_keys_df,
        groups_df.filter("records > 1"),
        ["kind", "key"],
        spread_by="patient_id",
        how="inner",
    )
    edges_df = matches_df.selectExpr("patient_id AS a", "first_id AS b")
    clusters_df = connected_components(edges_df).withColumnRenamed("node", "patient_id")
    return patients_df.join(clusters_df, "patient_id", "left").selectExpr(
        "patient_id",
        "coalesce(component, patient_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def doctor_flow_rank(silver: Tables, iterations: int = 20) -> DataFrame:
    """Compute PageRank over doctors, with an edge wherever a patient's next completed visit is to another doctor."""
    visits_df = silver["appointments"].filter(COMPLETED).drop("status")
    transitions_df = consecutive_pairs(
        visits_df, "patient_id", ["appointment_date", "appointment_id"], "doctor_id"
    )
    edges_df = (
        transitions_df.filter("earlier != later")
        .groupBy("earlier", "later")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges_df, iterations).withColumnRenamed("node", "doctor_id")
