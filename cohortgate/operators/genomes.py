"""Link sequencing samples to their deliveries and participants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.consent import is_eligible
from cohortgate.functions.identifiers import (
    genome_build,
    is_germline,
    patient_from_sample,
)
from cohortgate.operators.cohort import (
    PARTICIPANT_KEY,
    TRIAL_NUMBER_KEY,
    filter_eligible_forms,
)
from cohortgate.operators.joins import (
    PAIRS_PER_TASK,
    drop_members,
    flag_membership,
    inner_join,
    keep_members,
    distinct_keys,
    get_latest_per_key,
    left_join,
    aggregate_by_key,
    plain_join,
    hide_partitioning,
)
from cohortgate.operators.tablesets import union_by_name
from cohortgate.workspace import materialize, materialize_counted

SAMPLE_FIELDS = ("patientid", "sample_well", "sample_id")
DELIVERY_FIELDS = (
    "deliveryid",
    "delivery_date",
    "path",
    "bam_date",
    "bam_size",
    "status",
    "delivery_version",
)
MANIFEST_FIELDS = (*SAMPLE_FIELDS, *DELIVERY_FIELDS, "build")


def _select_deliveries(report: DataFrame) -> DataFrame:
    return report.select(
        F.col("platekey").alias("sample_well"),
        *DELIVERY_FIELDS,
        genome_build().alias("build"),
    )


def with_patientid(samples: DataFrame) -> DataFrame:
    """Return the plated samples with the patient id parsed from each sample id."""
    return samples.withColumn("patientid", patient_from_sample("sample_id")).select(
        *SAMPLE_FIELDS
    )


def join_deliveries(samples: DataFrame, report: DataFrame) -> DataFrame:
    """Build the sequencing manifest by left joining plated samples to their report lines."""
    plated_samples = with_patientid(samples)
    return left_join(plated_samples, _select_deliveries(report), "sample_well").select(
        *MANIFEST_FIELDS
    )


def get_latest_report_lines(report: DataFrame) -> DataFrame:
    """Return the latest report line for each well and delivery."""
    valid_lines = report.filter("platekey IS NOT NULL AND deliveryid IS NOT NULL")
    return get_latest_per_key(valid_lines, ["platekey", "deliveryid"], "report_no")


def upsert_deliveries(manifest: DataFrame, report: DataFrame) -> DataFrame:
    """Upsert a delivery report into the manifest, recording each row's outcome in ``change``.

    A reported delivery replaces the rows for its well that have the same or a null delivery id.
    """
    updates = materialize(_select_deliveries(get_latest_report_lines(report)))
    # A report is small relative to the manifest, so only rows for its wells are regrouped.
    affected = hide_partitioning(keep_members(manifest, updates, "sample_well"))
    # Wrap the join keys in structs for null-safe equality.
    sample_delivery_key = F.struct(*SAMPLE_FIELDS, "deliveryid").alias("delivered")
    upserts = affected.select(*SAMPLE_FIELDS).distinct().join(updates, "sample_well")
    upserts = flag_membership(
        upserts.select("*", sample_delivery_key),
        affected.select(sample_delivery_key),
        "delivered",
        "known",
    )
    well_delivery_key = F.struct("sample_well", "deliveryid").alias("slot")
    replaced_keys = updates.selectExpr(
        "sample_well", "explode(array(deliveryid, NULL)) AS deliveryid"
    )
    unchanged = drop_members(
        manifest.select("*", well_delivery_key),
        replaced_keys.select(well_delivery_key),
        "slot",
    )
    return upserts.selectExpr(
        *MANIFEST_FIELDS, "IF(known, 'updated', 'inserted') AS change"
    ).union(unchanged.selectExpr(*MANIFEST_FIELDS, "'kept' AS change"))


def unusable_report_lines(manifest: DataFrame, report: DataFrame) -> DataFrame:
    """Return the report lines that :func:`upsert_deliveries` cannot apply, with the ``reason``."""
    wells = manifest.selectExpr("sample_well AS platekey")
    reason = """CASE WHEN platekey IS NULL OR deliveryid IS NULL THEN 'missing_key'
        WHEN NOT known THEN 'unknown_well' END AS reason"""
    return (
        flag_membership(report, wells, "platekey", "known")
        .selectExpr("* EXCEPT (known)", reason)
        .filter("reason IS NOT NULL")
    )


def get_clinical_keys(consent: DataFrame, links: DataFrame) -> DataFrame:
    """Return each form's patient id with its linked ``patno`` and ``trialno``, for one study.

    Both come from the link row, so they are null without one even if the form has a trial number.
    """
    forms = consent.filter("patientid IS NOT NULL").selectExpr(
        "patientid", "trialno AS on_form"
    )
    link_keys = links.selectExpr("trialno AS on_form", "patno", "trialno")
    return left_join(forms, link_keys, "on_form").select(
        "patientid", "patno", "trialno"
    )


def link_genomes(
    sequencing: DataFrame, consent: DataFrame, links: DataFrame
) -> DataFrame:
    """Left join every sample to one study's clinical keys through its consent forms and links."""
    return left_join(sequencing, get_clinical_keys(consent, links), "patientid")


def count_linked_genomes(
    sequencing: DataFrame, consent: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the :func:`link_genomes` rows for samples with a form, per trial and ``patno``.

    Counts are pre-aggregated before each join, so duplicate ids don't cause a row explosion.
    Samples whose form has no link are counted under a null patno.
    """
    sample_counts = aggregate_by_key(
        sequencing, "patientid", F.count("*").alias("n_rows")
    )
    total = F.sum("n_rows").alias("n_rows")
    trialno_counts = hide_partitioning(
        consent.join(sample_counts, "patientid").groupBy(*TRIAL_NUMBER_KEY).agg(total)
    )
    return (
        left_join(trialno_counts, links, TRIAL_NUMBER_KEY, plain_join)
        .groupBy(*PARTICIPANT_KEY)
        .agg(total)
    )


def count_genomes_without_form(
    sequencing: DataFrame, consent: DataFrame, trials: Sequence[str]
) -> DataFrame:
    """Count, per trial, the sample rows whose patient id matches none of its consent forms."""
    samples = sequencing.selectExpr("patientid", "true AS sample")
    patients = (
        union_by_name([samples, consent.select("patientid", "trial")])
        .groupBy("patientid")
        .agg(
            F.count("sample").alias("n_rows"),
            F.array(*(F.max(F.col("trial") == trial) for trial in trials)).alias(
                "on_form"
            ),
        )
    )
    return (
        patients.selectExpr(
            "patientid", "n_rows", "posexplode(on_form) AS (place, found)"
        )
        .filter("patientid IS NULL OR found IS NOT TRUE")
        .groupBy(F.lit(list(trials))[F.col("place")].alias("trial"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def get_delivered_genomes(sequencing: DataFrame, consent: DataFrame) -> DataFrame:
    """Return samples with files on disk, once per eligible consent form, with its trial number."""
    forms = filter_eligible_forms(consent).select("patientid", "trialno")
    return inner_join(sequencing.filter("path IS NOT NULL"), forms, "patientid")


def find_unconsented_genomes(
    sequencing: DataFrame, consent: DataFrame, studies: Sequence[str]
) -> DataFrame:
    """Find patient ids that no study may release, with the ``reason`` and stored file totals."""
    is_known_study = F.col("trial").isin(list(studies))
    eligibility = aggregate_by_key(
        consent,
        "patientid",
        F.max(is_eligible()).alias("eligible"),
        F.max(is_eligible() & is_known_study).alias("admitted"),
    )
    reason = """CASE WHEN patientid IS NULL THEN 'no_patientid' WHEN eligible THEN 'unknown_study'
        WHEN NOT eligible THEN 'not_eligible' ELSE 'no_consent' END AS reason"""
    return (
        sequencing.filter("path IS NOT NULL")
        .groupBy("patientid", "path")
        .agg(F.max("bam_size").alias("bytes"))
        .groupBy("patientid")
        .agg(
            F.count("*").alias("n_paths"),
            F.expr("coalesce(sum(bytes), 0) AS total_bytes"),
        )
        .join(eligibility, "patientid", "left")
        .filter("admitted IS NOT TRUE")
        .selectExpr("patientid", reason, "n_paths", "total_bytes")
    )


def split_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split samples into germline and tumour DataFrames."""
    return samples.filter(is_germline()), samples.filter(~is_germline())


def pair_samples(
    samples: DataFrame, key: str, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Pair each participant's ``germline`` and ``tumour`` wells, with null for a missing side.

    A few input rows can produce very many pairs, which Spark's skew handling cannot detect. For
    such participants, germline rows are salted and tumour rows replicated to spread the join
    across tasks.
    """
    germline, tumour = (df.select(key, "sample_well") for df in split_samples(samples))
    germline = germline.toDF(key, "germline")
    tumour = tumour.toDF(key, "tumour")
    n_pairs = F.count_if(is_germline()).cast("double") * F.count_if(~is_germline())
    n_salts = F.ceil(n_pairs / pairs_per_task).alias("n_lots")
    salt_counts, n_extra_salts = materialize_counted(
        aggregate_by_key(samples, key, n_salts).filter("n_lots > 0"), "n_lots - 1"
    )
    salted_germline = germline.join(salt_counts, key).selectExpr(
        key, "germline", "pmod(xxhash64(germline), n_lots) AS lot"
    )
    replicated_tumour = tumour.join(salt_counts, key).selectExpr(
        key, "tumour", "explode(sequence(0, n_lots - 1)) AS lot"
    )
    if n_extra_salts:
        # An explicit partition count stops AQE from coalescing the small salted partitions.
        n_partitions = int(
            samples.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_germline = salted_germline.repartition(n_partitions, key, "lot").hint(
            "merge"
        )
    pairs = salted_germline.join(replicated_tumour, [key, "lot"]).drop("lot")
    return union_by_name(
        [
            pairs,
            drop_members(
                union_by_name([germline, tumour]), salt_counts, key, unique=True
            ),
        ]
    )


def get_latest_deliveries(sequencing: DataFrame) -> DataFrame:
    """Return the latest delivery and the distinct path count per patient and sample kind."""
    order_cols = ["delivery_date", "deliveryid", "sample_well", "path"]
    delivered = sequencing.filter("patientid IS NOT NULL AND path IS NOT NULL").select(
        "patientid",
        F.when(is_germline(), "germline").otherwise("tumour").alias("sample_kind"),
        "sample_well",
        "deliveryid",
        "delivery_date",
        "path",
    )
    return get_latest_per_key(
        delivered,
        ["patientid", "sample_kind"],
        order_cols,
        n_paths=F.count_distinct("path"),
    )


def find_well_conflicts(sequencing: DataFrame) -> DataFrame:
    """Find well assignments where a well has multiple samples or a sample has multiple wells."""
    assignments = distinct_keys(sequencing, ["sample_well", "sample_id"])
    samples_per_well = aggregate_by_key(
        assignments, "sample_well", F.count("*").alias("n_samples_in_well")
    )
    wells_per_sample = aggregate_by_key(
        assignments, "sample_id", F.count("*").alias("n_wells_of_sample")
    )
    return (
        assignments.join(samples_per_well, "sample_well")
        .join(wells_per_sample, "sample_id")
        .filter("n_samples_in_well > 1 OR n_wells_of_sample > 1")
        .select("sample_well", "sample_id", "n_samples_in_well", "n_wells_of_sample")
    )


def summarise_plate_progress(sequencing: DataFrame) -> DataFrame:
    """Summarise each plate's total, delivered and b37-only wells, bytes and last delivery date."""
    with_plate = sequencing.withColumn(
        "plate", F.substring_index("sample_well", "-", 1)
    )
    well_status = with_plate.groupBy("plate", "sample_well").agg(
        F.expr("max(path IS NOT NULL) AS delivered"),
        F.expr("max(path IS NOT NULL AND build <=> 'b37') AS on_b37"),
        F.expr("max(path IS NOT NULL AND build <=> 'b38') AS on_b38"),
        F.expr("max(delivery_date) FILTER (WHERE path IS NOT NULL) AS delivery_date"),
    )
    delivered = with_plate.filter("path IS NOT NULL")
    file_sizes = delivered.groupBy("plate", "path").agg(
        F.max("bam_size").alias("bytes")
    )
    return (
        well_status.unionByName(file_sizes, allowMissingColumns=True)
        .groupBy("plate")
        .agg(
            F.count("sample_well").alias("n_wells"),
            F.expr("count_if(delivered) AS n_delivered"),
            F.expr("count_if(on_b37 AND NOT on_b38) AS n_b37_only"),
            F.expr("coalesce(sum(bytes), 0) AS total_bytes"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
