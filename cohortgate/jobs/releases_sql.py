"""DuckDB SQL equivalents of the jobs in :mod:`cohortgate.jobs.releases`."""

from cohortgate.jobs.cohorts_sql import (
    RELEASED_RANDOMISATIONS,
    RELEASED_VISITS,
    RESOLVE_COHORT,
)
from cohortgate.jobs.exports_sql import replace_separators, format_plain_number
from cohortgate.jobs.linkage_sql import HARVEST_IDENTIFIERS
from cohortgate.jobs.shared_sql import (
    BIRTH_YEAR_EXPR,
    CURRENT_CONSENT_CTES,
    ELIGIBLE_EXPR,
    FORM_RECORDS_CTE,
    FORMS_CTE,
    POPLAR_ROSTER_CTES,
    ROWAN_ROSTER_CTES,
    cohort,
    mid_month_date,
    roster,
    join_eligible_roster,
)
from cohortgate.plans.catalog import CATALOG
from cohortgate.sources.case_reports import CASE_REPORTS


def _build_linked_study_ctes(trial: str, tables: tuple[str, ...]) -> str:
    """Build the CTEs for a study's consent, links, released rows and key validation result."""
    keys_query = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, patno FROM {table} WHERE trial = '{trial}'"
        for table in tables
    )
    return f"""{FORMS_CTE},
    consent AS (FROM forms WHERE study = '{trial}'),
    links AS (FROM trial_links WHERE trial = '{trial}'),
    members AS (FROM links WHERE trialno IN (SELECT trialno FROM consent WHERE eligible)),
    offered AS ({keys_query}),
    released AS (
        FROM (FROM offered UNION ALL
              SELECT 'genomes', patno
              FROM sequencing_manifest JOIN consent USING (patientid) JOIN links USING (trialno))
        WHERE patno IN (SELECT patno FROM members)
    ),
    verdict AS (
        SELECT count(trialno) = count(DISTINCT trialno)
               AND count(patientid) = count(DISTINCT patientid)
               AND (SELECT count(patno) = count(DISTINCT patno) FROM members)
               AND (SELECT count(patno) = count(*) FROM offered) AS published
        FROM consent WHERE eligible
    )"""


_TABLES = ("randomisations", "visits", "trial_links", "deaths")

RELEASE_LINKED_STUDY = f"""
WITH {_build_linked_study_ctes("Alder", _TABLES)}
SELECT table_name, patno, count(*) AS n_rows, (FROM verdict) AS published
FROM released GROUP BY table_name, patno
"""

RELEASE_FROM_EXTRACT_FOLDER = f"""
WITH {_build_linked_study_ctes("Alder", _TABLES)},
extracts(name, table_name) AS (
    VALUES ('rand', 'randomisations'), ('death', 'deaths'), ('trialno', 'trial_links'),
           ('genomes', 'genomes')
)
SELECT name AS table_name, count(patno) AS n_rows, count(DISTINCT patno) AS n_participants,
       IF((FROM verdict), 'written', 'refused') AS outcome
FROM extracts LEFT JOIN released USING (table_name) GROUP BY name
"""

RELEASE_WITH_EXCLUDED_EXTRACTS = f"""
WITH {_build_linked_study_ctes("Birch", _TABLES[:-1])}
SELECT table_name, count(patno) AS n_rows, count(DISTINCT patno) AS n_participants,
       IF((FROM verdict), 'written', 'refused') AS outcome
FROM (SELECT unnest({[*_TABLES[:-1], "genomes"]}) AS table_name)
LEFT JOIN released USING (table_name) GROUP BY table_name
UNION ALL SELECT 'deaths', NULL, NULL, 'excluded'
"""

RELEASE_GENOMES_BY_PATIENT = f"""
WITH {_build_linked_study_ctes("Fern", _TABLES)}
SELECT s.*, l.patno, l.trialno, (FROM verdict) AS published
FROM sequencing_manifest s
JOIN consent c ON c.patientid = s.patientid
LEFT JOIN links l ON l.trialno = c.trialno
WHERE s.patientid IN (SELECT patientid FROM consent WHERE eligible)
"""

_FORM_FIELDS = {
    form: fields for forms in CASE_REPORTS.values() for form, fields in forms.items()
}
_FORM_ROWS = ", ".join(
    f"{form} AS (SELECT trial, patno, unnest({form}) FROM {table} WHERE {form} IS NOT NULL)"
    for table, forms in CASE_REPORTS.items()
    for form in forms
)
_OTHER_FIELDS = {
    "randomisations": "dob sexf03 racef03 trialnof03",
    "deaths": "deaddaten deadcaus deadcausoth deadcausdetail deaddisstat othtxdeath seccand",
    "trial_links": "trialno v5_addition",
    "genomes": """patientid sample_well sample_id deliveryid delivery_date path bam_date bam_size
        status delivery_version build trialno""",
}
_LEFT_OUT = (
    ("Alder", "seccandeath", "secctypeoth"),
    ("Fern", "randomisations", "racef03"),
    ("Fern", "randomisations", "trialnof03"),
)


def _build_catalog_column(trial: str, table: str, field: str) -> str | None:
    """Build a SQL struct of a field's released column name, non-null count and latest date.

    Returns None if the study excludes the field.
    """
    name = field
    value_expr = f"t.{field}"
    is_date = field.endswith(("_date", "sdate"))
    if not (trial == "Fern" and table in _FORM_FIELDS):
        if field == "compby" or (trial, table, field) in _LEFT_OUT:
            return None
        if field.endswith("daten"):
            name = field[:-1]
            value_expr = mid_month_date(field)
            is_date = True
        if field.endswith("oth") or (trial, table, name) == (
            "Birch",
            "medhist",
            "lymassessdate",
        ):
            value_expr = "NULL"
    name, value_expr = "yobf03" if name == "dob" else name, (
        "true" if name == "v5_addition" else value_expr
    )
    last_date_expr = f"max({value_expr if is_date else 'NULL'})::DATE"
    return f"{{'column_name': '{name}', 'n_values': count({value_expr}), 'last_date': {last_date_expr}}}"


def _build_catalog_profile_query(trial: str) -> str:
    tables = tuple(CATALOG[trial].extracts)
    cohort_filter = f"trial = '{trial}' AND patno IN (SELECT patno FROM members)"
    patient_filter = "patientid IN (SELECT patientid FROM consent WHERE eligible)"
    profile_queries = []
    for table in (*tables, "genomes"):
        fields = ["patno", *(_FORM_FIELDS.get(table) or _OTHER_FIELDS[table].split())]
        column_exprs = filter(
            None, (_build_catalog_column(trial, table, field) for field in fields)
        )
        profile_queries.append(
            f"""SELECT '{table}' AS table_name, count(*) AS n_rows, [{", ".join(column_exprs)}] AS found
            FROM {table} t WHERE {patient_filter if (trial, table) == ("Fern", "genomes") else cohort_filter}"""
        )
    return f"""(
    WITH {_FORM_ROWS}, {_build_linked_study_ctes(trial, tables)},
    genomes AS (
        SELECT s.*, l.* FROM sequencing_manifest s JOIN consent c USING (patientid)
        LEFT JOIN links l ON l.trialno = c.trialno
    )
    SELECT '{trial}' AS trial, table_name, c.column_name, n_rows, c.n_values, c.last_date,
           (FROM verdict) AS published
    FROM (SELECT table_name, n_rows, unnest(found) AS c FROM ({" UNION ALL ".join(profile_queries)})))"""


RELEASE_FULL_EXTRACT_CATALOG = " UNION ALL ".join(
    map(_build_catalog_profile_query, CATALOG)
)


def _build_packing_list_query(name: str, rows: str, column_spec: str) -> str:
    """Build the query for a table's entry in each trial's file manifest.

    ``column_spec`` lists whitespace-separated column names; a ``*`` suffix marks a DOUBLE column.
    """
    column_names = column_spec.replace("*", "").split()
    value_exprs = (
        (
            format_plain_number(column[:-1])
            if "*" in column
            else replace_separators(f"r.{column}::VARCHAR")
        )
        for column in column_spec.split()
    )
    row_bytes_expr = " + ".join(
        f"coalesce(strlen({expr}), 0) + 1" for expr in value_exprs
    )
    return f"""
    SELECT t.trial, '{name}.txt' AS file_name, array_to_string({column_names}, chr(9)) AS header,
           count(patno) AS n_rows, count(DISTINCT patno) AS n_participants,
           {len(column_names)} AS min_fields, {len(column_names)} AS max_fields,
           ({len(" ".join(column_names)) + 1}
            + coalesce(sum({row_bytes_expr}) FILTER (patno IS NOT NULL), 0))::BIGINT AS n_bytes
    FROM (SELECT unnest({list(CATALOG)}) AS trial) t LEFT JOIN ({rows}) r ON r.trial = t.trial
    GROUP BY t.trial"""


_VISIT_COLUMNS = """visit_id trial patno timepoint entered_on assessdate fbcdate weight* hb* plts*
    wbc* alclympcyt* mrdpct* iwcll comments"""
_RANDOMISATION_COLUMNS = "trial patno yobf03 sexf03 racef03 trialnof03"

HAND_OVER_SINGLE_FILES = f"""
{_build_packing_list_query("visits", RELEASED_VISITS, _VISIT_COLUMNS)}
UNION ALL {_build_packing_list_query("randomisations", RELEASED_RANDOMISATIONS, _RANDOMISATION_COLUMNS)}
UNION ALL {_build_packing_list_query("cohort", RESOLVE_COHORT, "trial patno trialno n_forms sequenced")}
"""

# CTEs for the consent forms, links and cohort members, deduplicated and excluding ambiguous keys.
SETTLED_COHORT = f"""{FORMS_CTE},
consent AS (
    FROM forms f WHERE NOT f.eligible OR NOT EXISTS (
        FROM forms o
        WHERE o.eligible AND o.study = f.study
          AND (o.trialno = f.trialno OR o.patientid = f.patientid)
          AND (o.trialno <> f.trialno OR o.patientid <> f.patientid
               OR ((o.trialno || o.patientid) IS NULL, o.consent_id)
                < ((f.trialno || f.patientid) IS NULL, f.consent_id))
    )
),
claims AS (
    SELECT DISTINCT l.* FROM trial_links l
    JOIN consent c ON c.eligible AND c.study = l.trial AND c.trialno = l.trialno
),
members AS (SELECT trial, patno FROM claims GROUP BY ALL HAVING count(patno) = 1),
links AS (
    SELECT DISTINCT * FROM trial_links
    ANTI JOIN (FROM claims ANTI JOIN members USING (trial, patno)) USING (trial, patno)
    WHERE patno IS NOT NULL
)"""

_CATALOG_ROWS = " UNION ALL ".join(
    f"""SELECT '{trial}' AS trial, '{name}' AS table_name, count(*) AS n_rows
    FROM {"links" if extract.source == "trial_links" else extract.source}
    SEMI JOIN members USING (trial, patno) WHERE trial = '{trial}' AND {extract.rows}"""
    for trial, study in CATALOG.items()
    for name, extract in study.extracts.items()
)
RELEASE_SETTLED_CATALOG = f"""
WITH {SETTLED_COHORT},
genomes AS (
    SELECT study FROM sequencing_manifest s JOIN consent c USING (patientid)
    LEFT JOIN links l ON l.trial = c.study AND l.trialno = c.trialno
    WHERE IF(study = 'Fern',
             patientid IN (SELECT patientid FROM consent WHERE eligible AND study = 'Fern'),
             EXISTS (FROM members m WHERE m.trial = l.trial AND m.patno = l.patno))
)
SELECT *, 'written' AS outcome FROM (
    {_CATALOG_ROWS} UNION ALL
    SELECT trial, 'genomes', (SELECT count(*) FROM genomes WHERE study = trial)
    FROM (SELECT unnest({list(CATALOG)}) AS trial)
)
"""

RELEASE_SEQUENCED_COHORT = f"""
WITH {FORMS_CTE},
ids AS (
    SELECT trial, trialno, personid AS clinical_id FROM ({HARVEST_IDENTIFIERS})
    UNION SELECT trial, trialno, patno FROM trial_links
    WHERE trial IN ('Alder', 'Birch', 'Fern', 'Cedar') AND patno IS NOT NULL
),
admitted AS (
    SELECT i.*, patientid FROM ids i JOIN forms f ON f.study = i.trial AND f.trialno = i.trialno
    WHERE eligible AND patientid IN (SELECT patientid FROM sequencing_manifest)
),
form_rows AS (
    FROM (SELECT trial, personid AS clinical_id FROM registrations
          UNION ALL SELECT trial, personid FROM baselines) WHERE trial IN ('Rowan', 'Poplar')
    UNION ALL
    FROM (SELECT trial, patno FROM randomisations UNION ALL SELECT trial, patno FROM visits
          UNION ALL SELECT trial, patno FROM deaths) WHERE trial NOT IN ('Rowan', 'Poplar')
),
genome_rows AS (
    FROM (SELECT DISTINCT trial, clinical_id, patientid FROM admitted)
    JOIN sequencing_manifest USING (patientid)
)
SELECT trial, clinical_id, min(trialno) AS trialno,
       (SELECT count(*) FROM form_rows r WHERE r.trial = a.trial AND r.clinical_id = a.clinical_id)
           AS n_form_rows,
       (SELECT count(*) FROM genome_rows r
        WHERE r.trial = a.trial AND r.clinical_id = a.clinical_id)
           AS n_genome_rows
FROM admitted a GROUP BY trial, clinical_id
"""

RELEASE_COMPOSED_IDS = f"""
WITH {ROWAN_ROSTER_CTES}
SELECT table_name, personid, trialno, count(*) AS n_rows
FROM (SELECT 'registrations' AS table_name, personid, trialno
      FROM {join_eligible_roster("registrations", "personid", trial="Rowan")}
      UNION ALL SELECT 'baselines', personid, trialno
      FROM {join_eligible_roster("baselines", "personid", trial="Rowan")}
      UNION ALL SELECT 'genomes', personid, trialno
      FROM {join_eligible_roster("sequencing_manifest", "patientid", "r.trialno, r.personid")})
GROUP BY ALL
"""

RELEASE_PACKED_IDS = f"""
WITH {POPLAR_ROSTER_CTES}
SELECT personid, trialno, {BIRTH_YEAR_EXPR} AS regyob, regsex, comments, mhother
FROM {join_eligible_roster("registrations", "personid", trial="Poplar")}
"""

RELEASE_PARTIAL_KEYS = f"""
WITH {FORM_RECORDS_CTE},
{roster("Cedar", "SELECT patno, trialno FROM trial_links WHERE trial = 'Cedar'")},
keyed AS (
    SELECT form_name, fields[list_position(header, 'PatNo')] AS written,
           CASE WHEN regexp_full_match(written, '[0-9]+')
                THEN try_cast(written AS BIGINT) END AS patno
    FROM accepted WHERE form_name IS DISTINCT FROM 'drug_lots'
)
SELECT table_name, trialno, count(*) AS n_rows
FROM (SELECT form_name AS table_name, trialno FROM {join_eligible_roster("keyed", "patno")}
      UNION ALL SELECT form_name, NULL FROM accepted WHERE form_name = 'drug_lots'
      UNION ALL SELECT 'genomes', trialno FROM {join_eligible_roster("sequencing_manifest", "patientid")})
GROUP BY ALL
"""

RELEASE_GENOMES_ONLY = f"""
SELECT s.*, c.trialno
FROM sequencing_manifest s JOIN consent_manifest c ON c.patientid = s.patientid
WHERE trial = 'Cedar' AND {ELIGIBLE_EXPR} AND path IS NOT NULL
"""

_BOTH_COHORTS = (
    f"{CURRENT_CONSENT_CTES}, {cohort('earlier')}, {cohort('later', 'current_consent')}"
)

RELEASE_APPENDING = f"""
WITH {_BOTH_COHORTS}
SELECT trialno, patno,
       NOT EXISTS (FROM earlier e WHERE e.trial = l.trial AND e.patno = l.patno) AS v5_addition,
       (SELECT count(*) FROM visits v WHERE v.trial = l.trial AND v.patno = l.patno) AS n_visits
FROM trial_links l JOIN (FROM earlier UNION FROM later) USING (trial, patno)
WHERE trial = 'Alder'
"""

_ROWS_REMOVED = ", ".join(
    f"(SELECT count(*) FROM {table} t WHERE t.trial = w.trial AND t.patno = w.patno) AS n_{table}"
    for table in ("randomisations", "visits", "deaths")
)
WITHDRAWAL_PURGE = f"""
WITH {_BOTH_COHORTS}
SELECT trial, patno, {_ROWS_REMOVED} FROM (FROM earlier EXCEPT FROM later) w
"""

LOCATE_WITHDRAWN = f"""
SELECT trial, patno,
       list_filter(['deaths', 'randomisations', 'visits'],
                   lambda name, n: [n_deaths, n_randomisations, n_visits][n] > 0) AS tables
FROM ({WITHDRAWAL_PURGE})
"""

PUBLISH_AMENDED_RELEASE = f"""
WITH {_BOTH_COHORTS}
SELECT trial, table_name, patno, count(*) AS n_rows,
       NOT EXISTS (FROM earlier e WHERE e.trial = r.trial AND e.patno = r.patno) AS v5_addition,
       max(day) AS last_date
FROM (SELECT trial, 'visits' AS table_name, patno, {mid_month_date("assessdaten")} AS day FROM visits
      UNION ALL SELECT trial, 'deaths', patno, {mid_month_date("deaddaten")} FROM deaths
      UNION ALL SELECT trial, 'randomisations', patno, NULL FROM randomisations
      UNION ALL SELECT trial, 'trial_links', patno, NULL FROM trial_links) r
SEMI JOIN later USING (trial, patno)
WHERE trial IN ('Alder', 'Birch', 'Fern') GROUP BY trial, table_name, patno
"""

_LATEST = (
    "QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY entered_at DESC) = 1"
)
RELEASE_DIFF = f"""
WITH {_BOTH_COHORTS},
o AS (FROM (FROM visits WHERE entered_at < '2018-01-01' {_LATEST})
      JOIN earlier USING (trial, patno)),
n AS (FROM (FROM visits {_LATEST}) JOIN later USING (trial, patno))
SELECT visit_id, coalesce(n.trial, o.trial) AS trial, coalesce(n.patno, o.patno) AS patno,
       CASE WHEN o.trial IS NULL THEN 'added' WHEN n.trial IS NULL THEN 'removed'
            ELSE 'corrected' END AS change,
       o.entered_at AS old_entered_at, n.entered_at AS new_entered_at
FROM o FULL JOIN n USING (visit_id)
WHERE o.entered_at IS DISTINCT FROM n.entered_at
"""
