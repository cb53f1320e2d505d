"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`cohortgate.jobs.quality`."""

from cohortgate.jobs.shared_sql import FORMS_CTE, is_valid_month

_KEYED_TABLES = ("trial_links", "randomisations", "visits", "deaths")
_RECEIVED_TABLES = (*_KEYED_TABLES, "registrations", "baselines")

TABLE_DIMS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, trial, count(*) AS nrows,
               (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS ncols,
               count(DISTINCT t) AS n_distinct_rows
        FROM {table} t GROUP BY trial""" for table in _RECEIVED_TABLES
)

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, value AS n_missing,
               (SELECT count(*) FROM {table}) AS n_rows
        FROM (UNPIVOT (
            SELECT count(CASE WHEN coalesce(COLUMNS(*)::VARCHAR, '') IN ('', 'NA') THEN 1 END)
            FROM {table}) ON COLUMNS(*))"""
    for table in (
        *_RECEIVED_TABLES,
        "consent_manifest",
        "sequencing_manifest",
        "biobank_manifest",
    )
)

CHECK_UNIQUE_KEYS = f"""
WITH {FORMS_CTE},
admitted AS (FROM forms WHERE eligible AND study IN ('Alder', 'Birch', 'Fern', 'Cedar'))
SELECT trial, key_name, key_value, count(*) AS n_rows
FROM (SELECT study AS trial, 'trialno' AS key_name, trialno AS key_value FROM admitted
      UNION ALL SELECT study, 'patientid', patientid FROM admitted
      UNION ALL SELECT trial, 'patno', patno::VARCHAR FROM trial_links l
      WHERE EXISTS (FROM admitted a WHERE a.study = l.trial AND a.trialno = l.trialno))
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING n_rows > 1
"""

_KEYED_ROWS = " UNION ALL ".join(
    f"SELECT trial, '{table}' AS table_name, patno FROM {table}"
    for table in _KEYED_TABLES
)
CHECK_REQUIRED_KEY = f"""
WITH {FORMS_CTE},
studies AS (SELECT unnest(['Alder', 'Birch', 'Fern']) AS trial),
offered AS (
    SELECT trial, unnest({[*_KEYED_TABLES, "biobank_manifest", "genomes"]}) AS table_name FROM studies
),
held AS (
    {_KEYED_ROWS}
    UNION ALL
    SELECT unnest(['Alder', 'Birch', 'Fern']), 'biobank_manifest', NULL FROM biobank_manifest
    UNION ALL
    SELECT s.trial, 'genomes', l.patno
    FROM (SELECT unnest(['Alder', 'Birch', 'Fern']) AS trial, patientid FROM sequencing_manifest) s
    LEFT JOIN forms f ON f.study = s.trial AND f.patientid = s.patientid
    LEFT JOIN trial_links l ON l.trial = f.study AND l.trialno = f.trialno
)
SELECT o.trial, o.table_name, o.table_name <> 'biobank_manifest' AS has_key,
       count(h.trial) AS n_rows, CASE WHEN has_key THEN n_rows - count(patno) END AS n_null,
       has_key AND (n_null = 0 OR o.table_name = 'genomes') AS ok
FROM offered o LEFT JOIN held h ON h.trial = o.trial AND h.table_name = o.table_name
GROUP BY o.trial, o.table_name
"""

MONTH_TEXT_FINDINGS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, trial, {column} AS value,
               count(*) AS n_rows, count(DISTINCT patno) AS n_participants
        FROM {table} WHERE NOT {is_valid_month(column)} GROUP BY trial, {column}"""
    for table, column in (
        ("visits", "assessdaten"),
        ("visits", "fbcdaten"),
        ("deaths", "deaddaten"),
    )
)

IDENTIFIER_FORMAT_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               {column}.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
                   .regexp_replace('[a-z]', 'a', 'g') AS shape,
               count(*) AS n_rows, count(DISTINCT {column}) AS n_distinct, min({column}) AS example
        FROM {table} WHERE {column} IS NOT NULL GROUP BY shape"""
    for table, column in (
        ("consent_manifest", "patientid"),
        ("consent_manifest", "trialno"),
        ("biobank_manifest", "patientid"),
        ("biobank_manifest", "trialno"),
        ("trial_links", "trialno"),
        ("randomisations", "trialnof03"),
        ("sequencing_manifest", "sample_id"),
        ("sequencing_manifest", "sample_well"),
        ("delivery_report", "platekey"),
    )
)
