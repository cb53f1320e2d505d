"""End-to-end jobs that publish and amend releases of the programme's studies."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortgate.functions.columns import get_existing_columns
from cohortgate.operators.cohort import (
    PARTICIPANT_KEY,
    describe_cohort,
    filter_tables_by_cohort,
    filter_trial,
)
from cohortgate.operators.consent import current_consent
from cohortgate.operators.joins import keep_members, aggregate_by_key
from cohortgate.operators.profiling import profile_completeness
from cohortgate.operators.tablesets import (
    TableSet,
    create_literal_df,
    union_by_name,
    union_with_table_name,
)
from cohortgate.operators.visits import diff_releases, get_latest_visits
from cohortgate.plans import amendments, handover, joint_cohort, programme
from cohortgate.plans.catalog import CATALOG, DEDUPLICATED_CATALOG
from cohortgate.plans.programme import ALDER, BIRCH, FERN, build_linked_cohort
from cohortgate.plans.refresh import refresh_programme
from cohortgate.plans.release import (
    ReleaseResult,
    release_study,
    with_extract_folder,
    receipts_to_df,
)
from cohortgate.plans.studies import (
    CONSENT,
    GENOMES_TABLE,
    LINKS,
    SEQUENCING,
    LinkedStudy,
    Study,
)
from cohortgate.sinks.snapshots import read_snapshot
from cohortgate.sinks.store import TableStore
from cohortgate.sources.forms import FALLBACK_FORM_NAMES
from cohortgate.sources.released import scan_release
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import materialize, resolve_output_folder, map_concurrently


def _run_release(
    study: Study, data: TableSet, output: str | None, release_date: date | None
) -> ReleaseResult:
    return release_study(
        study,
        data,
        resolve_output_folder(data[CONSENT].sparkSession, output, "releases"),
        release_date,
    )


def _count_rows_per_key(tables: TableSet, **keys: str) -> DataFrame:
    """Count rows per table and key.

    ``keys`` maps column names to SQL types. Key columns missing from a table are filled with null.
    """

    def select_keys(df: DataFrame) -> DataFrame:
        key_exprs = {
            key: key if get_existing_columns(df, key) else "NULL" for key in keys
        }
        return df.selectExpr(
            *(f"{dtype}({key_exprs[key]}) AS {key}" for key, dtype in keys.items())
        )

    keys_df = union_with_table_name(
        {name: select_keys(df) for name, df in tables.items()}
    )
    return keys_df.groupBy("table_name", *keys).agg(F.count("*").alias("n_rows"))


def _count_rows_per_patno(
    study: LinkedStudy, data: TableSet, release: ReleaseResult
) -> DataFrame:
    """Count rows per patno in the verified tables, or the expected rows for a refused release."""
    if not release.published:
        return study.row_counts(study.load(data))
    return _count_rows_per_key(release.tables, patno="bigint")


def _summarize_table_outcomes(
    study: LinkedStudy, data: TableSet, release: ReleaseResult
) -> DataFrame:
    """Return each table's row count, participant count and outcome (written, refused, excluded)."""
    outcome = "written" if release.published else "refused"
    outcomes_df = create_literal_df(
        data[CONSENT].sparkSession,
        [
            {
                "table_name": name,
                "outcome": "excluded" if name in study.excluded else outcome,
            }
            for name in (*study.extracts, GENOMES_TABLE)
        ],
        "table_name string, outcome string",
    )
    is_included = F.max("outcome") != "excluded"
    return (
        union_by_name([outcomes_df, _count_rows_per_patno(study, data, release)])
        .groupBy("table_name")
        .agg(
            F.when(is_included, F.expr("coalesce(sum(n_rows), 0)")).alias("n_rows"),
            F.when(is_included, F.count("patno")).alias("n_participants"),
            F.max("outcome").alias("outcome"),
        )
    )


def _get_current_cohort(data: TableSet) -> DataFrame:
    return build_linked_cohort(
        data, current_consent(data[CONSENT], data["consent_updates"])
    )


def _get_or_create_release_store(data: TableSet, folder: str | None) -> TableStore:
    spark = data[CONSENT].sparkSession
    store = TableStore(spark, resolve_output_folder(spark, folder, "release"))
    if not store.version:
        extracts = {
            name: programme.EXTRACTS[name].of(data) for name in programme.LINKED_FORMS
        }
        amendments.append_new_members(store, extracts, build_linked_cohort(data))
    return store


def release_linked_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
    single_files: bool = False,
) -> DataFrame:
    """Release Alder using its link table and return row counts per table and participant."""
    data = TrialTables(spark, data_dir)
    release = _run_release(
        replace(ALDER, single_files=single_files), data, output, release_date
    )
    return _count_rows_per_patno(ALDER, data, release).withColumn(
        "published", F.lit(release.published)
    )


def release_with_excluded_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release Birch without its death forms and return each table's counts and outcome."""
    data = TrialTables(spark, data_dir)
    return _summarize_table_outcomes(
        BIRCH, data, _run_release(BIRCH, data, output, release_date)
    )


def release_genomes_by_patient(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release Fern and return its genomes table, which needs no matching clinical records."""
    data = TrialTables(spark, data_dir)
    release = _run_release(FERN, data, output, release_date)
    if release.published:
        genomes_df = release.tables[GENOMES_TABLE]
    else:
        inputs = FERN.load(data)
        genomes_df = FERN.released_genomes(inputs, FERN.select_cohort(inputs))
    return genomes_df.withColumn("published", F.lit(release.published))


def release_composed_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release Rowan, which has no link table, and count rows per table, personid and trialno."""
    release = _run_release(
        programme.ROWAN, TrialTables(spark, data_dir), output, release_date
    )
    return _count_rows_per_key(release.tables, personid="bigint", trialno="string")


def release_packed_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release Poplar and return its registrations.

    Poplar's source trial numbers use a packed format and are sometimes missing.
    """
    release = _run_release(
        programme.POPLAR, TrialTables(spark, data_dir), output, release_date
    )
    return release.tables["registrations"].select(
        "personid", "trialno", "regyob", "regsex", "comments", "mhother"
    )


def release_partial_keys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release Cedar directly from its raw files and count rows per table and trial number."""
    tables = _run_release(
        programme.CEDAR, TrialTables(spark, data_dir), output, release_date
    ).tables
    form_name_by_table = {table: form for form, table in FALLBACK_FORM_NAMES.items()}
    return _count_rows_per_key(tables, trialno="string").replace(
        form_name_by_table, subset="table_name"
    )


def release_genomes_only(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release Cedar's delivered genomes ahead of its clinical data and return the genomes table."""
    release = _run_release(
        programme.CEDAR_INTERIM, TrialTables(spark, data_dir), output, release_date
    )
    return release.tables[GENOMES_TABLE]


def release_full_extract_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release the linked studies with one table per form and profile column completeness.

    Studies whose release is refused are also profiled.
    """
    data, output = TrialTables(spark, data_dir), resolve_output_folder(
        spark, output, "releases"
    )

    def release_and_profile(study_name: str) -> DataFrame:
        study = CATALOG[study_name]
        release = release_study(study, data, output, release_date)
        tables = release.tables
        if not release.published:
            inputs = study.load(data)
            cohort = {
                name: materialize(df)
                for name, df in study.select_cohort(inputs).items()
            }
            tables = study.tables(inputs, cohort)
        return profile_completeness(tables).withColumn(
            "published", F.lit(release.published)
        )

    return union_with_table_name(
        map_concurrently(spark, release_and_profile, CATALOG), "trial"
    )


def release_settled_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Release the full catalog, excluding participants with ambiguous keys.

    Returns the row count and outcome of each table.
    """
    data, output = TrialTables(spark, data_dir), resolve_output_folder(
        spark, output, "releases"
    )

    def release_and_summarize(name: str) -> DataFrame:
        release = release_study(DEDUPLICATED_CATALOG[name], data, output, release_date)
        if not release.published:
            return _summarize_table_outcomes(
                DEDUPLICATED_CATALOG[name], data, release
            ).drop("n_participants")
        receipts_df = receipts_to_df(spark, release.receipts)
        return receipts_df.selectExpr(
            "table_name", "nrows AS n_rows", "'written' AS outcome"
        )

    return union_with_table_name(
        map_concurrently(spark, release_and_summarize, DEDUPLICATED_CATALOG), "trial"
    )


def hand_over_single_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Export each linked study as one text file per table and return the file manifests.

    If ``snapshot`` points to an existing release snapshot, its tables are exported instead.
    """
    data = TrialTables(spark, data_dir)
    output = resolve_output_folder(spark, output, "hand_over")
    if snapshot:
        return handover.hand_over(read_snapshot(spark, snapshot), output, release_date)
    consent_df = programme.get_linked_consent(data)
    cohort_df = materialize(describe_cohort(consent_df, data[LINKS], data[SEQUENCING]))
    filtered_tables = filter_tables_by_cohort(
        data.pick("visits", "randomisations"), cohort_df, unique=True
    )
    tables = {
        **{
            name: programme.EXTRACTS[name].of(filtered_tables)
            for name in filtered_tables
        },
        "cohort": cohort_df,
    }
    return handover.hand_over_studies(
        programme.LINKED_STUDIES, tables, output, release_date
    )


def release_from_extract_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
    folder: str = f"{programme.POLICY_FOLDER}/extracts",
) -> DataFrame:
    """Release Alder using a folder of query files and return each table's counts and outcome."""
    study, data = with_extract_folder(ALDER, TrialTables(spark, data_dir), folder)
    return _summarize_table_outcomes(
        study, data, _run_release(study, data, output, release_date)
    )


def release_sequenced_cohort(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
    require_sequenced: bool = True,
) -> DataFrame:
    """Release all studies' sequenced participants as one cohort and count rows per participant."""
    tables = joint_cohort.release_joint_cohort(
        programme.STUDIES,
        TrialTables(spark, data_dir),
        {name: programme.EXTRACTS[name] for name in programme.LINKED_FORMS},
        resolve_output_folder(spark, output, "joint_release"),
        release_date,
        require_sequenced,
    ).tables
    member_key = joint_cohort.MEMBER_KEY
    cohort_table = joint_cohort.COHORT_TABLE
    projected_tables = {
        name: df if name == cohort_table else df.select(*member_key)
        for name, df in tables.items()
    }
    return (
        union_with_table_name(projected_tables)
        .groupBy(*member_key)
        .agg(
            F.min("trialno").alias("trialno"),
            F.count_if(~F.col("table_name").isin(cohort_table, GENOMES_TABLE)).alias(
                "n_form_rows"
            ),
            F.count_if(F.col("table_name") == GENOMES_TABLE).alias("n_genome_rows"),
        )
    )


def release_appending(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release Alder, then append newly consented participants.

    Returns the link rows with their visit counts and a flag marking the additions.
    """
    data = TrialTables(spark, data_dir)
    store = TableStore(spark, resolve_output_folder(spark, output, "release"))
    tables = {
        LINKS: ALDER.own_rows(data[LINKS]),
        "visits": ALDER.own_rows(data["visits"]).drop(
            "compby", "comments", "comment_flagged"
        ),
    }
    flag_columns = {LINKS: "v5_addition"}
    if not store.version:
        amendments.append_new_members(
            store, tables, ALDER.own_rows(build_linked_cohort(data)), flag_columns
        )
    amendments.append_new_members(
        store, tables, ALDER.own_rows(_get_current_cohort(data)), flag_columns
    )
    visit_counts_df = aggregate_by_key(
        store.read("visits"), "patno", F.count("*").alias("n_visits")
    )
    return (
        store.read(LINKS)
        .join(visit_counts_df, "patno", "left")
        .selectExpr(
            "trialno", "patno", "v5_addition", "coalesce(n_visits, 0) AS n_visits"
        )
    )


def withdrawal_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge participants without current consent from the stored release; return the removal log.

    If ``output`` has no release yet, one is first created from the original consent manifest.
    """
    data = TrialTables(spark, data_dir)
    removal_log_df = amendments.purge_withdrawn(
        _get_or_create_release_store(data, output), _get_current_cohort(data)
    )
    return removal_log_df.select(
        *PARTICIPANT_KEY, *(f"n_{name}" for name in programme.LINKED_FORMS)
    )


def locate_withdrawn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the tables containing each withdrawn participant, using the stored release's index.

    Nothing is purged. If ``output`` has no release yet, one is first created from the original
    consent manifest.
    """
    data = TrialTables(spark, data_dir)
    index_df = amendments.find_files_to_purge(
        _get_or_create_release_store(data, output), _get_current_cohort(data)
    )
    form_table_col = F.when(
        F.col("table_name").isin(*programme.LINKED_FORMS), F.col("table_name")
    )
    return index_df.groupBy(*PARTICIPANT_KEY).agg(
        F.sort_array(F.collect_set(form_table_col)).alias("tables")
    )


def publish_amended_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Apply current consent to the stored release, publish it as text and summarise the output.

    If ``stored`` has no release yet, one is first created from the original consent manifest.
    """
    data = TrialTables(spark, data_dir)
    flag_columns = {LINKS: "v5_addition"}
    store = TableStore(spark, resolve_output_folder(spark, stored, "release"))
    tables = {
        name: programme.EXTRACTS[name].of(data) for name in programme.LINKED_FORMS
    }
    tables[LINKS] = data[LINKS]
    study_names = [study.name for study in programme.LINKED_STUDIES]
    if not store.version:
        amendments.append_new_members(
            store,
            tables,
            filter_trial(build_linked_cohort(data), study_names),
            flag_columns,
        )
    paths = amendments.publish_amended(
        store,
        tables,
        _get_current_cohort(data),
        programme.LINKED_STUDIES,
        resolve_output_folder(spark, output, "releases"),
        release_date,
        flag_columns,
    )
    return (
        union_by_name(
            union_with_table_name(scan_release(spark, f"{path}/tables"))
            for path in paths.values()
        )
        .groupBy("trial", "table_name", F.expr("bigint(patno) AS patno"))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("max(v5_addition = 'TRUE') AS v5_addition"),
            F.expr("max(date(coalesce(assessdate, deaddate))) AS last_date"),
        )
        .withColumn(
            "v5_addition",
            F.max("v5_addition").over(Window.partitionBy(*PARTICIPANT_KEY)),
        )
    )


def release_diff(
    spark: SparkSession, data_dir: str, previous_cutoff: date = date(2018, 1, 1)
) -> DataFrame:
    """List the assessments that a new release would add, remove or correct.

    The previous release is reconstructed from the records entered before ``previous_cutoff``,
    using the original consent manifest.
    """
    data = TrialTables(spark, data_dir)
    versions_df = data["visits"].select("visit_id", "entered_at", *PARTICIPANT_KEY)
    previous_versions_df = versions_df.filter(
        f"entered_at < TIMESTAMP_NTZ '{previous_cutoff.isoformat()}'"
    )
    return diff_releases(
        keep_members(
            get_latest_visits(previous_versions_df),
            build_linked_cohort(data),
            PARTICIPANT_KEY,
        ),
        keep_members(
            get_latest_visits(versions_df), _get_current_cohort(data), PARTICIPANT_KEY
        ),
    )


def refresh_all_studies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release_date: date | None = None,
) -> DataFrame:
    """Run the full pipeline from raw files to releases and feed. Rerun it if interrupted."""
    folder = resolve_output_folder(spark, output, "refresh")
    return refresh_programme(spark, TrialTables(spark, data_dir), folder, release_date)
