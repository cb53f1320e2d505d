"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

ELIGIBLE_EXPR = "coalesce((valid_consent OR patient_deceased) AND NOT outstanding_consent_query, false)"
STUDY_EXPR = "CASE WHEN trial = 'Fern/Cedar' THEN 'Fern' ELSE trial END"
IS_GERMLINE_EXPR = "coalesce(contains(sample_id, '_GL'), false)"
GENOME_BUILD_EXPR = """CASE WHEN delivery_version IN ('V1', 'V2', 'V3') THEN 'b37'
    WHEN delivery_version IS NOT NULL THEN 'b38' END"""
BIRTH_YEAR_EXPR = r"""CASE WHEN regexp_matches(regdob, '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)')
    THEN year(try_cast(replace(regdob[1:10], '/', '-') AS DATE))::INTEGER END"""

FORMS_CTE = f"forms AS (SELECT *, {STUDY_EXPR} AS study, {ELIGIBLE_EXPR} AS eligible FROM consent_manifest)"

LATEST_EDITS_CTE = """last_edits AS (
    SELECT * FROM consent_updates
    QUALIFY row_number() OVER (PARTITION BY consent_id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

CURRENT_CONSENT_CTES = f"""{LATEST_EDITS_CTE}, current_consent AS (
    SELECT * FROM consent_manifest ANTI JOIN last_edits USING (consent_id)
    UNION ALL BY NAME
    SELECT * FROM last_edits WHERE NOT deleted
)"""

LATEST_REPORT_LINES_CTE = """last_lines AS (
    SELECT * FROM delivery_report WHERE platekey IS NOT NULL AND deliveryid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY platekey, deliveryid ORDER BY report_no DESC) = 1
)"""


def is_valid_month(column: str) -> str:
    return rf"""(regexp_full_match({column}, ' *\d\d?/\d{{4}} *')
        AND try_cast(split_part({column}, '/', 1) AS INTEGER) BETWEEN 1 AND 12)"""


def mid_month_date(column: str) -> str:
    month, year = (f"split_part({column}, '/', {part})::INTEGER" for part in (1, 2))
    return f"CASE WHEN {is_valid_month(column)} THEN make_date({year}, {month}, 15) END"


def compose_trialno(site: str, patient_number: str) -> str:
    return f"printf('%03d-%04d', {site}, {patient_number})"


def unpack_trialno(column: str) -> str:
    trialno = compose_trialno(f"{column} // 10000", f"{column} % 10000")
    return f"CASE WHEN {column} >= 10000 THEN {trialno} END"


def cohort(name: str = "cohort", consent: str = "consent_manifest") -> str:
    return f"""{name} AS (
        SELECT DISTINCT l.trial, l.patno
        FROM trial_links l
        JOIN (SELECT {STUDY_EXPR} AS study, trialno FROM {consent} WHERE {ELIGIBLE_EXPR}) c
          ON c.study = l.trial AND c.trialno = l.trialno
        WHERE l.patno IS NOT NULL
    )"""


def roster(trial: str, identities_query: str) -> str:
    return f"""roster AS (
        SELECT *, {ELIGIBLE_EXPR} AS eligible
        FROM ({identities_query})
        FULL JOIN (SELECT * FROM consent_manifest WHERE trial = '{trial}') USING (trialno)
    )"""


ROWAN_ROSTER_CTES = roster(
    "Rowan",
    f"""SELECT *, {compose_trialno("hospitalsite", "patientno")} AS trialno
    FROM (SELECT personid, patientno, hospitalsite FROM registrations WHERE trial = 'Rowan'
          UNION SELECT personid, patientno, hospitalsite FROM baselines WHERE trial = 'Rowan')
    WHERE personid IS NOT NULL AND patientno IS NOT NULL AND hospitalsite IS NOT NULL""",
)
POPLAR_ROSTER_CTES = roster(
    "Poplar",
    f"""SELECT * FROM (
        SELECT personid, {unpack_trialno("regtrialno")} AS trialno FROM registrations
        WHERE trial = 'Poplar'
        UNION SELECT personid, {unpack_trialno("patientno")} FROM baselines WHERE trial = 'Poplar')
    WHERE personid IS NOT NULL AND trialno IS NOT NULL""",
)


def join_eligible_roster(
    table: str, join_key: str, roster_columns: str = "r.trialno", trial: str = ""
) -> str:
    """Return a subquery joining a table to the roster, for keys with an eligible roster row.

    Each table row appears once per matching roster row.
    """
    trial_filter = f"AND t.trial = '{trial}'" if trial else ""
    return f"""(
        SELECT t.*, {roster_columns} FROM {table} t JOIN roster r ON r.{join_key} = t.{join_key}
        WHERE t.{join_key} IN (SELECT {join_key} FROM roster WHERE eligible) {trial_filter}
    )"""


def _fields(record: str, sep: str) -> str:
    return f"""list_transform(
        regexp_extract_all({record} || '{sep}', '((?:"[^"]*"|[^"{sep}])*)[{sep}]', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _split_records(text: str) -> str:
    return rf"""list_transform(
        regexp_extract_all({text}, '(?:"[^"]*"|[^"\n])*\n|(?:"[^"]*"|[^"\n])+'),
        lambda r: regexp_replace(r, '\r?\n$', ''))"""


FORM_RECORDS_CTE = f"""form_records AS (
    SELECT file_path, form_name, record_no, {_fields("first_line", "|")} AS header,
           list_transform({_fields("record", "|")}, lambda f: nullif(nullif(f, ''), 'NA')) AS fields
    FROM (SELECT file_path, form_name, records[1] AS first_line, unnest(records) AS record,
                 generate_subscripts(records, 1) - 1 AS record_no
          FROM (SELECT *, list_filter({_split_records("body")}, lambda r: r <> '') AS records
                FROM inbox_files WHERE kind = 'form'))
), accepted AS (SELECT * FROM form_records WHERE record_no > 0 AND len(fields) = len(header))"""

_BODY_AFTER_PREAMBLE = r"regexp_extract(body, '(?s)^(?:[^\n]*\n){6}(.*)', 1)"
PLATE_ROWS_CTES = rf"""plate_records AS (
    SELECT file_path, received_at, {_fields("first_line", ",")} AS header,
           {_fields("record", ",")} AS fields,
           list_has_all(header, ['Sample ID', 'Sample Well']) AS named,
           fields[IF(named, list_position(header, 'Sample ID'), 1)] AS sample_id,
           fields[IF(named, list_position(header, 'Sample Well'), 2)] AS well
    FROM (SELECT file_path, received_at, records[1] AS first_line, unnest(records[2:]) AS record
          FROM (SELECT *, {_split_records(_BODY_AFTER_PREAMBLE)} AS records
                FROM inbox_files WHERE kind = 'plate'))
), plate_rows AS (
    SELECT file_path, received_at, sample_id,
           regexp_replace(replace(well, '_DNA', '-DNA'), '_([A-H])([0-9])$', '_\10\2')
               AS sample_well
    FROM plate_records WHERE sample_id <> '' AND well <> ''
)"""
