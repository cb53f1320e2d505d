"""Record linkage jobs for clinical records, consent forms, biobank ID pairs and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.functions.consent import CONSENT_FLAGS
from cohortgate.functions.identifiers import compose_trialno, unpack_trialno
from cohortgate.operators import genomes, links, near_ids, reconcile, roster, tangles
from cohortgate.operators.tablesets import union_by_name, union_manifests
from cohortgate.plans.programme import (
    ALDER,
    BIRCH,
    FERN,
    POPLAR,
    ROSTER_FORMS,
    ROWAN,
    resolve_study_labels,
    get_linked_consent,
)
from cohortgate.sinks.text import write_audit_tsv
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import materialize, resolve_output_folder


def link_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples with their Alder patno and trial number, where available."""
    trial_tables = TrialTables(spark, data_dir)
    return genomes.link_genomes(
        trial_tables["sequencing_manifest"],
        ALDER.own_consent(trial_tables),
        ALDER.own_rows(trial_tables["trial_links"]),
    )


def harvest_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect participant identifiers from the Rowan and Poplar forms, flagging ambiguous ones."""
    trial_tables = TrialTables(spark, data_dir)
    forms_per_study = [
        study.numbers.numbered_forms(
            {name: study.own_rows(trial_tables[name]) for name in study.forms}
        )
        for study in (ROWAN, POPLAR)
    ]
    forms = {
        name: union_by_name(study_forms[name] for study_forms in forms_per_study)
        for name in ROSTER_FORMS
    }
    return roster.summarise_identity_evidence(forms, "personid")


def participant_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the Rowan audit manifest, a full outer join of identities and consent forms."""
    trial_tables = TrialTables(spark, data_dir)
    manifest_df = materialize(
        roster.participant_manifest(
            ROWAN.roster(ROWAN.load(trial_tables)), trial_tables["sequencing_manifest"]
        )
    )
    write_audit_tsv(
        manifest_df,
        f"{resolve_output_folder(spark, output, 'roster')}/participant_manifest",
    )
    return manifest_df


def cohort_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of consenting Poplar participants, with or without clinical data."""
    inputs = POPLAR.load(TrialTables(spark, data_dir))
    return POPLAR.released_genomes(inputs, materialize(POPLAR.roster(inputs)))


def reconcile_identifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which sources contain each form's identifiers and what the biobank maps them to."""
    trial_tables = TrialTables(spark, data_dir)
    biobank_df = trial_tables["biobank_manifest"]
    rowan_df, poplar_df = (
        study.own_rows(trial_tables["registrations"]) for study in (ROWAN, POPLAR)
    )
    clinical_sources = {
        "in_alder": ALDER.own_rows(trial_tables["trial_links"]),
        "in_birch": BIRCH.own_rows(trial_tables["trial_links"]),
        "in_rowan": rowan_df.withColumn(
            "trialno", compose_trialno("hospitalsite", "patientno")
        ),
        "in_poplar": poplar_df.withColumn("trialno", unpack_trialno("regtrialno")),
    }
    columns = ("consent_id", "trial", "patientid", "trialno", *CONSENT_FLAGS)
    classified_df = reconcile.diagnose_forms(
        trial_tables["consent_manifest"].select(*columns),
        biobank_df,
        trial_tables["sequencing_manifest"],
        clinical_sources,
    )
    report_df = materialize(reconcile.lookup_crosswalk(classified_df, biobank_df))
    write_audit_tsv(
        report_df,
        f"{resolve_output_folder(spark, output, 'reconciliation')}/reconciliation",
    )
    return report_df.drop(*CONSENT_FLAGS)


def crosswalk_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biobank ID pairs that conflict with a consent form, with supporting evidence."""
    trial_tables = TrialTables(spark, data_dir)
    return reconcile.find_crosswalk_mismatches(
        trial_tables["consent_manifest"], trial_tables["biobank_manifest"]
    )


def infer_link_by_suffix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer missing Fern links from trial number suffixes and return the outcome for each.

    The completed link table is written with an ``inferred`` flag.
    """
    trial_tables = TrialTables(spark, data_dir)
    existing_links_df = FERN.own_rows(trial_tables["trial_links"])
    forms_df = union_manifests(
        trial_tables.pick("randomisations", "visits"), ["trial", "patno"]
    )
    outcomes_df = materialize(
        links.infer_link_by_suffix(
            FERN.own_consent(trial_tables), existing_links_df, FERN.own_rows(forms_df)
        )
    )
    all_links_df = links.with_inferred_links(existing_links_df, outcomes_df, FERN.name)
    all_links_df.write.parquet(
        f"{resolve_output_folder(spark, output, 'links')}/trial_links"
    )
    return outcomes_df


def confirm_trialno_by_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose trial numbers for unlinked consent forms by matching on initials and birth date."""
    trial_tables = TrialTables(spark, data_dir)
    return links.match_by_initials_and_dob(
        get_linked_consent(trial_tables),
        trial_tables["trial_links"],
        trial_tables["randomisations"],
    )


def repair_trialno_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forms that match a clinical record only after normalising padding or separators."""
    trial_tables = TrialTables(spark, data_dir)
    return links.find_repairable_trialnos(
        resolve_study_labels(trial_tables["consent_manifest"]),
        trial_tables["trial_links"],
    )


def check_linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consent forms whose trial number could cause the wrong person's data to be released."""
    trial_tables = TrialTables(spark, data_dir)
    return links.find_suspect_links(
        resolve_study_labels(trial_tables["consent_manifest"]),
        trial_tables["trial_links"],
        trial_tables["randomisations"],
    )


def near_patientid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match unlinked samples to consent forms by patient ID, up to an edit distance of 1."""
    trial_tables = TrialTables(spark, data_dir)
    return near_ids.fuzzy_match_consent_ids(
        trial_tables["sequencing_manifest"], trial_tables["consent_manifest"]
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked identifiers into connected components to detect conflated identities."""
    trial_tables = TrialTables(spark, data_dir)
    return tangles.identity_clusters(
        trial_tables["consent_manifest"], trial_tables["biobank_manifest"]
    )


def consent_query_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the identifier graph to find every ID that an open consent query may affect."""
    trial_tables = TrialTables(spark, data_dir)
    return tangles.consent_query_reach(
        trial_tables["consent_manifest"], trial_tables["biobank_manifest"]
    )


def one_to_one_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a one-to-one mapping between patient IDs and trial numbers."""
    trial_tables = TrialTables(spark, data_dir)
    return tangles.one_to_one_crosswalk(
        trial_tables["consent_manifest"], trial_tables["biobank_manifest"]
    )
