"""Study specification types. Each defines the cohort, tables and fields of a release."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import get_existing_columns
from cohortgate.functions.identifiers import digits_to_key
from cohortgate.operators import cohort as cohorts
from cohortgate.operators import doubts, gates, genomes, profiling
from cohortgate.operators import roster as rosters
from cohortgate.operators.disclosure import get_free_text_values
from cohortgate.operators.exposure import FieldPolicy
from cohortgate.operators.joins import (
    Join,
    inner_join,
    choose_join_strategy,
    keep_members,
    distinct_keys,
    hide_partitioning,
)
from cohortgate.operators.projection import (
    Field,
    null_field,
    check_denylist,
    project_allowlist,
    redact_columns,
    truncate_birth_dates_to_year,
)
from cohortgate.operators.tablesets import (
    TableSet,
    union_by_name,
    union_with_table_name,
)
from cohortgate.sinks.text import write_audit_tsv, write_release_tsv
from cohortgate.sources.forms import (
    build_form_tables,
    header_has_column,
    cluster_form_records,
    get_rejected_records,
)
from cohortgate.sources.tables import get_received_files
from cohortgate.workspace import materialize, map_concurrently, run_concurrently

CONSENT = "consent_manifest"
LINKS = "trial_links"
SEQUENCING = "sequencing_manifest"
GENOMES_TABLE = "genomes"


@dataclass(frozen=True)
class StudyInputs:
    """Inputs to a study's release: its forms and consent rows, plus the shared tables."""

    shared: TableSet
    consent: DataFrame
    forms: TableSet = field(default_factory=dict)
    set_aside: TableSet = field(default_factory=dict)


@dataclass(frozen=True, kw_only=True)
class Study(ABC):
    """Base class for study specifications.

    ``shared_labels`` lists additional consent labels that apply to the study. ``require_sequenced``
    restricts consent forms to sequenced participants. ``snapshot`` writes a typed copy of the
    release alongside the text output. ``single_files`` writes each table as one ``<name>.txt``
    instead of a folder of part files.
    """

    name: str
    shared_labels: tuple[str, ...] = ()
    require_sequenced: bool = False
    snapshot: bool = False
    single_files: bool = False

    @property
    def folder(self) -> str:
        """The folder that holds the study's dated releases."""
        return self.name

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter a table to this study, or return it unchanged if it has no ``trial`` column."""
        return (
            cohorts.filter_trial(df, self.name)
            if get_existing_columns(df, "trial")
            else df
        )

    def own_consent(self, data: TableSet) -> DataFrame:
        consent = cohorts.filter_trial(data[CONSENT], [self.name, *self.shared_labels])
        if self.shared_labels:
            consent = cohorts.map_labels_to_studies(
                consent, dict.fromkeys(self.shared_labels, self.name)
            )
        if self.require_sequenced:
            consent = keep_members(consent, data[SEQUENCING], "patientid")
        return consent

    def clinical_ids(self, data: TableSet) -> DataFrame:
        """Return ``(trial, trialno, clinical_id)``, the participant keys of the study's forms."""
        return self.own_rows(data[LINKS]).selectExpr(
            "trial", "trialno", "patno AS clinical_id"
        )

    def load(self, data: TableSet) -> StudyInputs:
        return StudyInputs(data, self.own_consent(data))

    def findings(self, inputs: StudyInputs) -> DataFrame | None:
        """Return release blockers as ``(problem, subject, value, n_rows)``; None if unchecked."""
        return None

    @abstractmethod
    def select_cohort(self, inputs: StudyInputs) -> TableSet:
        """Return the tables that define the cohort. A release freezes them before writing."""

    @abstractmethod
    def tables(self, inputs: StudyInputs, cohort: TableSet) -> TableSet:
        """Return the tables released to researchers."""

    def reports(
        self, inputs: StudyInputs, cohort: TableSet, tables: TableSet
    ) -> TableSet:
        """Return the audit tables, which are internal to the data team."""
        return inputs.set_aside

    def write_report(self, report: DataFrame, path: str) -> None:
        write_audit_tsv(report, path)


def _patno_or_null(form: DataFrame) -> Column:
    return (
        F.col("patno")
        if get_existing_columns(form, "patno")
        else F.expr("bigint(NULL) AS patno")
    )


def _duplicates_to_findings(duplicates: DataFrame) -> DataFrame:
    return duplicates.selectExpr(
        "'repeated_key' AS problem",
        "key_name AS subject",
        "key_value AS value",
        "n_rows",
    )


@dataclass(frozen=True)
class Extract:
    """A released table, defined by a source table, a field allowlist and a SQL row filter."""

    source: str
    fields: Sequence[Field | str] | None = None
    rows: str = "true"

    def __post_init__(self):
        if self.fields and "patno" not in self._by_name():
            raise ValueError(f"an extract of {self.source} must release patno")

    def _by_name(self) -> dict[str, Field | str]:
        return {getattr(entry, "name", entry): entry for entry in self.fields}

    def without(self, *names: str) -> Extract:
        """Return a copy of the extract without the named fields."""
        fields = self._by_name()
        for name in names:
            del fields[name]
        return replace(self, fields=list(fields.values()))

    def blanking(self, name: str) -> Extract:
        """Return a copy of the extract with one field set to null, preserving its position."""
        return replace(
            self, fields=list({**self._by_name(), name: null_field(name)}.values())
        )

    def of(self, tables: TableSet) -> DataFrame:
        return project_allowlist(tables[self.source].filter(self.rows), self.fields)


@dataclass(frozen=True, kw_only=True)
class LinkedStudy(Study):
    """A study with a link table, released through allowlists and only if its key checks pass.

    Extracts named in ``excluded`` are neither validated nor written. With ``genomes_by_patient``,
    a consenting participant's genomes are released even without a clinical record.

    Rows that would block the release can instead be withheld and reported in the audit tables:
    ``settle_forms`` enables this for consent forms, and ``settle_links`` for patnos. The key checks
    still run on the remaining rows.

    ``identifying`` names the fields that SQL-defined extracts must not expose.
    """

    extracts: Mapping[str, Extract]
    excluded: Collection[str] = ()
    genomes_by_patient: bool = False
    settle_forms: bool = False
    settle_links: bool = False
    identifying: FieldPolicy = FieldPolicy()

    @property
    def active_extracts(self) -> dict[str, Extract]:
        return {
            name: extract
            for name, extract in self.extracts.items()
            if name not in self.excluded
        }

    def _slices(self) -> dict[str, list[str]]:
        """Map each source table to the row filters of the active extracts that read it."""
        filters_by_source = {}
        for extract in self.active_extracts.values():
            filters_by_source.setdefault(extract.source, []).append(extract.rows)
        return filters_by_source

    def links(self, inputs: StudyInputs) -> DataFrame:
        links = self.own_rows(inputs.shared[LINKS])
        return (
            links
            if get_existing_columns(links, "trial")
            else links.withColumn("trial", F.lit(self.name))
        )

    def load(self, data: TableSet) -> StudyInputs:
        # Rows that match no extract are not released, so their keys must not block the release.
        forms = {
            source: self.own_rows(data[source]).filter(
                " OR ".join(f"({condition})" for condition in filters)
            )
            for source, filters in self._slices().items()
        }
        inputs = StudyInputs(data, self.own_consent(data), forms)
        if self.settle_forms:
            consent, withheld = doubts.settle_forms(inputs.consent)
            inputs = replace(
                inputs, consent=consent, set_aside={"withheld_consent": withheld}
            )
        if self.settle_links:
            links, withheld = doubts.settle_links(self.links(inputs), inputs.consent)
            missing_keys = gates.check_required_key(forms, "patno", [self.name]).filter(
                "NOT ok"
            )
            inputs = StudyInputs(
                ChainMap({LINKS: links}, data),
                inputs.consent,
                {
                    name: links if name == LINKS else df.dropna(subset="patno")
                    for name, df in forms.items()
                },
                {
                    **inputs.set_aside,
                    "withheld_links": withheld,
                    "keyless_rows": missing_keys,
                },
            )
        return inputs

    def findings(self, inputs: StudyInputs) -> DataFrame:
        duplicates = gates.find_duplicate_cohort_keys(
            inputs.consent, self.links(inputs)
        )
        missing_keys = gates.check_required_key(
            inputs.forms, "patno", [self.name]
        ).filter("NOT ok")
        return _duplicates_to_findings(duplicates).union(
            missing_keys.selectExpr(
                "IF(has_key, 'null_key', 'no_key_column')",
                "table_name",
                "'patno'",
                "coalesce(n_null, n_rows)",
            )
        )

    def members(self, inputs: StudyInputs) -> DataFrame:
        return distinct_keys(
            cohorts.resolve_cohort(inputs.consent, self.links(inputs)), "patno"
        )

    def _forms_with_genomes(self, inputs: StudyInputs) -> DataFrame:
        if not self.genomes_by_patient:
            return inputs.consent
        eligible = cohorts.get_cohort_keys(inputs.consent, "patientid")
        return hide_partitioning(keep_members(inputs.consent, eligible, "patientid"))

    def select_cohort(self, inputs: StudyInputs) -> TableSet:
        members = self.members(inputs)
        links = self.links(inputs)
        if GENOMES_TABLE in self.excluded:
            return {"members": members}
        if self.genomes_by_patient:
            keys = genomes.get_clinical_keys(self._forms_with_genomes(inputs), links)
        else:
            keys = genomes.get_clinical_keys(
                inputs.consent, keep_members(links, members, "patno")
            )
            keys = keys.filter("patno IS NOT NULL")
        return {"members": members, "genome_keys": keys}

    def released_genomes(self, inputs: StudyInputs, cohort: TableSet) -> DataFrame:
        return inner_join(inputs.shared[SEQUENCING], cohort["genome_keys"], "patientid")

    def tables(self, inputs: StudyInputs, cohort: TableSet) -> TableSet:
        filtered = cohorts.filter_tables_by_cohort(
            inputs.forms, cohort["members"], "patno", unique=True
        )
        # A source read by several extracts is filtered to the cohort once, and sorted so that each
        # extract can skip the row groups of the others.
        reused = {
            source: filtered[source].sortWithinPartitions(
                *map(F.expr, sorted(set(filters)))
            )
            for source, filters in self._slices().items()
            if len(filters) > 1
        }
        filtered |= map_concurrently(
            inputs.consent.sparkSession, lambda s: materialize(reused[s]), reused
        )
        tables = {
            name: extract.of(filtered) for name, extract in self.active_extracts.items()
        }
        if GENOMES_TABLE not in self.excluded:
            tables[GENOMES_TABLE] = self.released_genomes(inputs, cohort)
        return tables

    def _destinations(self, source: str) -> Column:
        """Explode each source row into its extract names, with null where the filter rejects it."""
        names = (
            F.when(F.expr(extract.rows), name)
            for name, extract in self.active_extracts.items()
            if extract.source == source
        )
        return F.explode(F.array(*names)).alias("table_name")

    def row_counts(self, inputs: StudyInputs) -> DataFrame:
        """Compute ``(table_name, patno, n_rows)`` for the release without building its tables."""
        form_counts = (
            union_by_name(
                df.select(self._destinations(name), _patno_or_null(df))
                for name, df in inputs.forms.items()
            )
            .filter("table_name IS NOT NULL")
            .groupBy("table_name", "patno")
            .agg(F.count("*").alias("n_rows"))
        )
        members = self.members(inputs)
        if GENOMES_TABLE in self.excluded:
            return keep_members(form_counts, members, "patno")
        consent = self._forms_with_genomes(inputs)
        links = self.links(inputs)
        genome_counts = genomes.count_linked_genomes(
            inputs.shared[SEQUENCING], consent, links
        )
        genome_counts = union_with_table_name(
            {GENOMES_TABLE: genome_counts.drop("trial")}
        )
        if self.genomes_by_patient:
            return keep_members(form_counts, members, "patno").union(genome_counts)
        return keep_members(form_counts.union(genome_counts), members, "patno")


@dataclass(frozen=True)
class CompositeTrialNumbers:
    """Trial numbers composed from site and patient number columns present in some forms."""

    site: str
    number: str

    @property
    def sources(self) -> Collection[str]:
        return self.site, self.number

    def numbered_forms(self, forms: TableSet) -> TableSet:
        return rosters.with_composed_trialno(forms, self.site, self.number)


@dataclass(frozen=True)
class PackedTrialNumbers:
    """Trial numbers packed into one partially populated column, given per form in ``columns``."""

    columns: Mapping[str, str]

    @property
    def sources(self) -> Collection[str]:
        return self.columns.values()

    def numbered_forms(self, forms: TableSet) -> TableSet:
        return rosters.with_unpacked_trialno(forms, self.columns)


@dataclass(frozen=True, kw_only=True)
class RosterStudy(Study):
    """A study whose forms are released with roster trial numbers and without denylisted columns.

    ``forms`` names its tables; if empty, they are read from the received form files.
    ``numbers`` defines how the forms encode trial numbers; if unset, the link table supplies them.
    Forms without a participant key are withheld unless listed in ``keyless``. With
    ``require_unique_keys``, a participant with multiple roster rows blocks the release instead of
    being released once per row.
    """

    key: str
    denylist: Sequence[str]
    forms: Sequence[str] = ()
    numbers: CompositeTrialNumbers | PackedTrialNumbers | None = None
    birth_years: Mapping[str, str] = field(default_factory=dict)
    free_text: Sequence[str] = ()
    keyless: Collection[str] = ()
    require_unique_keys: bool = False
    snapshot: bool = True

    @property
    def identity_columns(self) -> list[str]:
        if isinstance(self.numbers, CompositeTrialNumbers):
            return ["trialno", self.key, self.numbers.number, self.numbers.site]
        return ["trialno", self.key]

    def load(self, data: TableSet) -> StudyInputs:
        forms = received_forms = {
            name: self.own_rows(data[name]) for name in self.forms
        }
        audit_tables = {}
        if not self.forms:
            records = materialize(
                cluster_form_records(get_received_files(data, "form"))
            )
            # A file without the key may lack its header, so record values would become column names.
            is_keyless = F.col("form_name").isin(list(self.keyless))
            is_usable = header_has_column(self.key) | is_keyless.eqNullSafe(True)
            forms, received_forms = run_concurrently(
                records.sparkSession,
                lambda: build_form_tables(records.filter(is_usable), with_origin=False),
                lambda: build_form_tables(records, with_origin=False),
            )
            withheld = records.filter(~is_usable).groupBy("file_path", "form_name")
            audit_tables["withheld_files"] = withheld.agg(
                F.max("record_no").alias("n_records")
            )
            audit_tables["quarantine"] = get_rejected_records(records)
        forms = {name: self._with_numeric_keys(df) for name, df in forms.items()}
        if GENOMES_TABLE in forms:
            raise ValueError(f"a form cannot be called {GENOMES_TABLE}")
        if received_forms:
            check_denylist(received_forms, [*self.denylist, *self.birth_years])
        return StudyInputs(data, self.own_consent(data), forms, audit_tables)

    def _with_numeric_keys(self, form: DataFrame) -> DataFrame:
        keys = get_existing_columns(
            form, [self.key, *(self.numbers.sources if self.numbers else ())]
        )
        string_keys = [key for key in keys if (key, "string") in form.dtypes]
        return (
            form.withColumns({key: digits_to_key(key) for key in string_keys})
            if string_keys
            else form
        )

    def clinical_ids(self, data: TableSet) -> DataFrame:
        if not self.numbers:
            return super().clinical_ids(data)
        return self.identities(self.load(data)).select(
            F.lit(self.name).alias("trial"),
            "trialno",
            F.col(self.key).alias("clinical_id"),
        )

    def identities(self, inputs: StudyInputs) -> DataFrame:
        if not self.numbers:
            return self.own_rows(inputs.shared[LINKS]).select(*self.identity_columns)
        forms_with_trialno = self.numbers.numbered_forms(inputs.forms)
        return rosters.collect_identifiers(forms_with_trialno, self.identity_columns)

    def roster(self, inputs: StudyInputs) -> DataFrame:
        return rosters.build_roster(self.identities(inputs), inputs.consent)

    def findings(self, inputs: StudyInputs) -> DataFrame | None:
        if not self.require_unique_keys:
            return None
        roster = self.roster(inputs)
        participants, samples = (
            rosters.admitted(roster, key) for key in (self.key, "patientid")
        )
        duplicates = gates.find_duplicate_keys(participants, [self.key, "trialno"])
        return _duplicates_to_findings(
            duplicates.union(gates.find_duplicate_keys(samples, "patientid"))
        )

    def select_cohort(self, inputs: StudyInputs) -> TableSet:
        return {"roster": self.roster(inputs)}

    def released_forms(
        self, inputs: StudyInputs, roster: DataFrame, join: Join = inner_join
    ) -> TableSet:
        if not inputs.forms:
            return {}
        packed_columns = (
            self.numbers.sources if isinstance(self.numbers, PackedTrialNumbers) else ()
        )
        forms = {
            name: truncate_birth_dates_to_year(
                df.drop(*get_existing_columns(df, [*self.denylist, *packed_columns])),
                self.birth_years,
            )
            for name, df in inputs.forms.items()
        }
        # In a form that bypasses the cohort filter, a trial number would identify a participant
        # whose consent is unknown.
        for name in forms.keys() & self.keyless:
            forms[name] = redact_columns(
                forms[name], get_existing_columns(forms[name], "trialno")
            )
        return cohorts.filter_tables_by_mixed_keys(
            {name: df for name, df in forms.items() if df.columns},
            {self.key: roster.filter("export_to_research")},
            routes={
                name: self.key
                for name, df in forms.items()
                if get_existing_columns(df, self.key)
            },
            keyless=self.keyless,
            gate=lambda form, _, key: rosters.attach_trialno(form, roster, key, join),
        )

    def released_genomes(
        self, inputs: StudyInputs, roster: DataFrame, join: Join = inner_join
    ) -> DataFrame:
        sequencing = inputs.shared[SEQUENCING]
        id_columns = self.identity_columns
        return rosters.get_cohort_genomes(sequencing, roster, id_columns, join).drop(
            *self.denylist
        )

    def tables(self, inputs: StudyInputs, cohort: TableSet) -> TableSet:
        args = (
            inputs,
            cohort["roster"],
            choose_join_strategy(cohort["roster"], self.key, "patientid"),
        )
        return {
            **self.released_forms(*args),
            GENOMES_TABLE: self.released_genomes(*args),
        }

    def reports(
        self, inputs: StudyInputs, cohort: TableSet, tables: TableSet
    ) -> TableSet:
        manifest = rosters.participant_manifest(
            cohort["roster"], inputs.shared[SEQUENCING]
        )
        reports = {"participant_manifest": manifest, **inputs.set_aside}
        if inputs.forms:
            reports["table_dims"] = profiling.table_dims(inputs.forms)
            reports["null_profile"] = profiling.null_profile(inputs.forms)
        if self.free_text:
            reports["free_text"] = get_free_text_values(tables, self.free_text)
        return reports


@dataclass(frozen=True, kw_only=True)
class GenomesOnlyStudy(Study):
    """A study with no clinical data yet, so only its delivered genomes are released."""

    @property
    def folder(self) -> str:
        """A separate folder, to avoid colliding with a full release of the study on the same day."""
        return f"{self.name}-genomes"

    def select_cohort(self, inputs: StudyInputs) -> TableSet:
        return {
            "consent": cohorts.flag_eligible(inputs.consent, inputs.shared[SEQUENCING])
        }

    def tables(self, inputs: StudyInputs, cohort: TableSet) -> TableSet:
        return {
            GENOMES_TABLE: genomes.get_delivered_genomes(
                inputs.shared[SEQUENCING], cohort["consent"]
            )
        }

    def reports(
        self, inputs: StudyInputs, cohort: TableSet, tables: TableSet
    ) -> TableSet:
        return {
            "participant_manifest": cohort["consent"].drop("form_initials", "form_dob")
        }

    def write_report(self, report: DataFrame, path: str) -> None:
        write_release_tsv(report, path)
