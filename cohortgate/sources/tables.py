"""Schemas and readers for a trial programme's tables, each stored as a Parquet file or folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.sources.case_reports import CASE_REPORTS, build_table_schema
from cohortgate.workspace import map_concurrently

_CONSENT_FIELDS = """trial string, patientid string, trialno string, valid_consent boolean,
    outstanding_consent_query boolean, patient_deceased boolean, partial_consent boolean"""
_DELIVERY_FIELDS = """deliveryid string, delivery_date date, path string, bam_date date,
    bam_size bigint, status string, delivery_version string"""

SCHEMAS = {
    "consent_manifest": f"""consent_id bigint, {_CONSENT_FIELDS}, form_initials string,
        form_dob date""",
    "consent_updates": f"""update_id bigint, consent_id bigint, changed_at timestamp_ntz,
        arrived_at timestamp_ntz, deleted boolean, {_CONSENT_FIELDS}""",
    "trial_links": "patno bigint, trial string, trialno string",
    "sequencing_manifest": f"""patientid string, sample_well string, sample_id string,
        {_DELIVERY_FIELDS}, build string""",
    "delivery_report": f"report_no bigint, report_type string, platekey string, {_DELIVERY_FIELDS}",
    "biobank_manifest": "patientid string, trialno string, origin string",
    "randomisations": """patno bigint, trial string, initf03 string, dob date, nhsnof03 string,
        sexf03 string, racef03 string, trialnof03 string""",
    "visits": """visit_id bigint, patno bigint, trial string, timepoint string,
        entered_at timestamp_ntz, assessdaten string, fbcdaten string, weight double, hb double,
        plts double, wbc double, alclympcyt double, mrdpct double, iwcll string, compby string,
        comments string, comment_flagged boolean""",
    "deaths": """patno bigint, trial string, deaddaten string, deadcaus string, deadcausoth string,
        deadcausdetail string, deaddisstat string, othtxdeath string, seccand string""",
    "registrations": """personid bigint, trial string, patientno bigint, hospitalsite bigint,
        regtrialno bigint, regdob string, regsex string, patinitials string, nhsno string,
        regconsultant string, compby string, comments string, mhother string""",
    "baselines": """personid bigint, trial string, patientno bigint, hospitalsite bigint,
        sample_sal_date string, sample_40_date string, bmt_cllcells double, hb double, plts double,
        wbc double, invname string, compby string, comments string, ct_node_spec string""",
    "inbox_files": """file_path string, kind string, form_name string, received_at timestamp_ntz,
        body string, workbook binary""",
    **{table: build_table_schema(table) for table in CASE_REPORTS},
}


class TrialTables(Mapping[str, DataFrame]):
    """A mapping of ``<folder>/<name>.parquet`` tables, loaded lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def pick(self, *names: str) -> dict[str, DataFrame]:
        """Return the named tables as a table set."""
        return {name: self[name] for name in names}

    def as_stored(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables with their on-disk schemas, for checks that need every column."""
        return map_concurrently(
            self._spark, lambda name: self._spark.read.parquet(self._path(name)), names
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def get_received_files(tables: Mapping[str, DataFrame], kind: str) -> DataFrame:
    """Return the received files of one kind: ``plate``, ``form``, ``biobank`` or ``consent``."""
    return tables["inbox_files"].filter(F.col("kind") == kind)
