"""DuckDB batch queries equivalent to the final results of :mod:`cohortgate.jobs.streams`."""

from cohortgate.jobs.intake_sql import BUILD_SEQUENCING_MANIFEST
from cohortgate.jobs.shared_sql import (
    GENOME_BUILD_EXPR,
    ELIGIBLE_EXPR,
    FORMS_CTE,
    IS_GERMLINE_EXPR,
    LATEST_EDITS_CTE,
    LATEST_REPORT_LINES_CTE,
    PLATE_ROWS_CTES,
    STUDY_EXPR,
    cohort,
    mid_month_date,
    is_valid_month,
)

STREAM_CONSENT_STATE = f"""
WITH {FORMS_CTE}, {LATEST_EDITS_CTE},
latest AS (
    FROM consent_manifest ANTI JOIN last_edits USING (consent_id) UNION ALL BY NAME FROM last_edits
)
SELECT consent_id, trialno,
       CASE WHEN deleted THEN 'deleted' WHEN {ELIGIBLE_EXPR} THEN 'eligible' ELSE 'not_eligible' END
           AS state,
       changed_at,
       (SELECT count(DISTINCT update_id) FROM consent_updates u WHERE u.consent_id = l.consent_id)
           AS n_updates,
       state <> 'eligible' AND consent_id IN (SELECT consent_id FROM forms WHERE eligible)
           AS revoked
FROM latest l
"""

STREAM_WITHDRAWAL_ALERTS = f"""
SELECT DISTINCT update_id, visit_id, entered_at, consent_id, changed_at, v.trial, v.patno
FROM (SELECT *, {STUDY_EXPR} AS study FROM consent_updates WHERE NOT deleted AND NOT {ELIGIBLE_EXPR}) u
JOIN trial_links l ON l.trial = u.study AND l.trialno = u.trialno
JOIN visits v ON v.trial = l.trial AND v.patno = l.patno
WHERE entered_at BETWEEN changed_at AND changed_at + INTERVAL 30 DAY
"""

STREAM_GATED_VISITS = f"""
WITH {cohort()}
SELECT DISTINCT visit_id, entered_at, trial, patno, timepoint,
       {mid_month_date("assessdaten")} AS assessdate, hb, wbc
FROM visits JOIN cohort USING (trial, patno)
"""

STREAM_ENTRY_QUALITY = f"""
SELECT trial, date_trunc('month', entered_at)::DATE AS entry_month, count(*) AS n_rows,
       count(*) - count(patno) AS n_null_patno, count(*) - count(hb) AS n_null_hb,
       count(*) FILTER (NOT {is_valid_month("assessdaten")}) AS n_bad_month
FROM visits GROUP BY trial, entry_month
"""

STREAM_PLATE_INTAKE = f"""
WITH {PLATE_ROWS_CTES}
SELECT sample_well, sample_id, file_path, received_at,
       count(DISTINCT file_path) OVER (PARTITION BY sample_well) AS n_files
FROM plate_rows
QUALIFY row_number() OVER (
    PARTITION BY sample_well ORDER BY received_at DESC, file_path DESC, sample_id DESC) = 1
"""

STREAM_DELIVERY_TOTALS = f"""
WITH {LATEST_REPORT_LINES_CTE}
SELECT date_trunc('week', delivery_date)::DATE AS week_start, {GENOME_BUILD_EXPR} AS build, status,
       count(*) AS n_deliveries, coalesce(sum(bam_size), 0)::BIGINT AS total_bytes
FROM last_lines GROUP BY ALL
"""

STREAM_PAIR_READY = f"""
WITH deliveries AS (
    SELECT patientid, {IS_GERMLINE_EXPR} AS germline, delivery_date, path, true AS known
    FROM sequencing_manifest
    UNION ALL
    SELECT patientid, {IS_GERMLINE_EXPR}, r.delivery_date, r.path, false
    FROM sequencing_manifest JOIN delivery_report r ON platekey = sample_well
)
SELECT patientid, min(delivery_date) FILTER (germline) AS germline_date,
       min(delivery_date) FILTER (NOT germline) AS tumour_date,
       greatest(germline_date, tumour_date) AS ready_date
FROM deliveries WHERE patientid IS NOT NULL AND path IS NOT NULL AND delivery_date IS NOT NULL
GROUP BY patientid
HAVING count(DISTINCT germline) = 2 AND count(DISTINCT germline) FILTER (known) < 2
"""

STREAM_SEQUENCING_MANIFEST = BUILD_SEQUENCING_MANIFEST
