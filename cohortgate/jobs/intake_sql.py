"""DuckDB SQL equivalents of the :mod:`cohortgate.jobs.intake` jobs that read text files."""

from cohortgate.jobs.shared_sql import (
    GENOME_BUILD_EXPR,
    FORM_RECORDS_CTE,
    PLATE_ROWS_CTES,
    mid_month_date,
)

_PATIENTID_EXPR = (
    "regexp_replace(sample_id, '_(GL|T1|T2|CLL|T1_REPEAT1)$', '') AS patientid"
)


def build_plate_wells_query(relation: str) -> str:
    """Build a query for the non-empty wells below each plate file's detected header row.

    ``relation`` must have ``file_path`` and ``body`` columns.
    """
    return rf"""
    WITH plate_lines AS (
        SELECT file_path, line_no,
               list_transform(
                   regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields,
               list_has_all(fields, ['Sample ID', 'Sample Well']) AS named
        FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
              FROM (SELECT file_path, regexp_split_to_array(body, '\r?\n') AS lines FROM {relation}))
    ),
    headers AS (
        SELECT DISTINCT ON (file_path) file_path, line_no AS header_line,
               IF(named, list_position(fields, 'Sample ID'), 1) AS sample_at,
               IF(named, list_position(fields, 'Sample Well'), 2) AS well_at
        FROM plate_lines
        ORDER BY named DESC, IF(named, 0, len(list_filter(fields, lambda f: f <> ''))) DESC, line_no
    )
    SELECT file_path, line_no, header_line, fields[sample_at] AS sample_id,
           regexp_replace(replace(fields[well_at], '_DNA', '-DNA'), '_([A-H])([0-9])$', '_\10\2')
               AS sample_well, {_PATIENTID_EXPR}
    FROM plate_lines JOIN headers USING (file_path)
    WHERE line_no > header_line AND sample_id <> '' AND sample_well <> ''
    """


LOAD_PLATES_ANY_PREAMBLE = build_plate_wells_query("inbox_files WHERE kind = 'plate'")

BUILD_SEQUENCING_MANIFEST = f"""
WITH {PLATE_ROWS_CTES}
SELECT {_PATIENTID_EXPR}, sample_well, sample_id, deliveryid, delivery_date, path, bam_date, bam_size,
       status, delivery_version, {GENOME_BUILD_EXPR} AS build
FROM plate_rows LEFT JOIN delivery_report ON platekey = sample_well
"""

LOAD_RECEIVED_FORMS = f"""
WITH {FORM_RECORDS_CTE}
SELECT file_path, form_name, record_no, generate_subscripts(header, 1)::INTEGER AS column_no,
       unnest(header) AS column_name, unnest(fields) AS value
FROM accepted
"""

INFER_FORM_TYPES = rf"""
WITH {FORM_RECORDS_CTE},
cells AS (
    SELECT form_name, unnest(header) AS column_name, unnest(fields) AS value FROM accepted
    UNION ALL SELECT form_name, unnest(header), NULL FROM form_records WHERE record_no = 0
)
SELECT form_name, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(value IN ('TRUE', 'FALSE')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(value, '-?\d{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values,
       count(*) FILTER (NOT regexp_full_match(value, '-?\d+(\.\d+)?')) AS n_non_numeric,
       max(length(value))::INTEGER AS max_length
FROM cells GROUP BY form_name, column_name
"""

FORM_HEADER_DRIFT = r"""
WITH headers AS (
    SELECT file_path, form_name,
           string_split(regexp_split_to_array(body, '\r?\n')[1], '|') AS names,
           count(*) OVER (PARTITION BY form_name) AS n_files
    FROM inbox_files WHERE kind = 'form' AND form_name IS NOT NULL AND body <> ''
),
uses AS (
    SELECT form_name, column_name, count(DISTINCT file_path) AS n_files_with
    FROM (SELECT *, unnest(names) AS column_name FROM headers) GROUP BY ALL
)
SELECT file_path, column_name, form_name,
       IF(list_contains(names, column_name), 'extra', 'missing') AS drift, n_files_with, n_files
FROM headers JOIN uses USING (form_name)
WHERE list_contains(names, column_name) <> (n_files_with > n_files / 2)
"""

FILE_SHAPE_COUNTS = r"""
WITH measured AS (
    SELECT file_path, list_transform(
        regexp_extract_all(replace(body, chr(0), ''), '[^\n]*\n|[^\n]+'),
        lambda line: IF(line = chr(10), 0, len(string_split(line, '|')))::INTEGER) AS fields
    FROM inbox_files WHERE kind = 'form'
)
SELECT file_path, greatest(len(fields) - 1, 0) AS n_lines, list_min(fields) AS min_fields,
       list_max(fields) AS max_fields, min_fields = max_fields AS uniform
FROM measured
"""

_EXTRACT_COLUMNS = {
    "rand": "patno yobf03 sexf03 racef03 trialnof03",
    "death": "patno deaddate deadcaus deadcausoth deadcausdetail deaddisstat othtxdeath seccand",
    "trialno": "trialno patno v5_addition",
}
RUN_EXTRACT_FOLDER = f"""
WITH rand AS (SELECT *, year(dob) AS yobf03 FROM randomisations),
death AS (SELECT * REPLACE (NULL AS deadcausoth), {mid_month_date("deaddaten")} AS deaddate FROM deaths),
trialno AS (SELECT *, true AS v5_addition FROM trial_links)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS extract_name, '{column}' AS column_name, {position} AS column_no,
               count(*) AS n_rows, count(*) - count(e.{column}) AS n_missing,
               count(DISTINCT e.{column}) AS n_distinct
        FROM {name} e"""
    for name, columns in _EXTRACT_COLUMNS.items()
    for position, column in enumerate(columns.split(), 1)
)
