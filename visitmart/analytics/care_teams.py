"""Groups of providers who are connected through shared patients."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.operators.components import connected_components
from visitmart.operators.frames import summarize, union_all
from visitmart.operators.skew import lookup_join
from visitmart.storage.scratch import materialize

# A patient ID with more providers than this is treated as a placeholder shared by many patients.
MAX_PROVIDERS_PER_PATIENT = 10


def care_team_groups(
    encounters_df: DataFrame, max_providers: int = MAX_PROVIDERS_PER_PATIENT
) -> DataFrame:
    """Return the group ID (its minimum provider ID) and group size for each provider with a completed visit."""
    completed_df = encounters_df.filter("encounter_status = 'completed'")
    patient_providers_df = materialize(
        completed_df.select("patient_id", "provider_id").dropna().distinct()
    )

    # Linking a patient's providers to their minimum provider ID gives the same components as linking every pair.
    patients_df = summarize(
        patient_providers_df,
        ["patient_id"],
        "min(provider_id) AS hub",
        "count(*) AS providers",
    )
    shared_patients_df = patients_df.filter(f"providers BETWEEN 2 AND {max_providers}")
    components_df = connected_components(
        lookup_join(patient_providers_df, shared_patients_df, "patient_id").select(
            "provider_id", "hub"
        )
    )

    singletons_df = patient_providers_df.selectExpr(
        "provider_id AS node", "provider_id AS root"
    )
    members_df = summarize(
        union_all([singletons_df, components_df]), ["node"], "min(root) AS root"
    )
    sizes_df = summarize(components_df, ["root"], "count(*) AS others")
    return lookup_join(
        members_df, sizes_df, "root", "left", source=components_df
    ).selectExpr(
        "node AS provider_id",
        "root AS group_id",
        "coalesce(others, 0) + 1 AS group_size",
    )
