"""DuckDB reference queries for :mod:`cohortgate.jobs.cohorts`."""

from cohortgate.jobs.shared_sql import (
    FORMS_CTE,
    IS_GERMLINE_EXPR,
    cohort,
    mid_month_date,
)

FLAG_ELIGIBLE = f"""
WITH {FORMS_CTE}
SELECT consent_id, study, patientid, trialno,
       (valid_consent OR patient_deceased) AND NOT outstanding_consent_query AS export_to_research,
       EXISTS (FROM sequencing_manifest s WHERE s.patientid = f.patientid) AS in_genome_manifest
FROM forms f
WHERE trial IN ('Alder', 'Birch', 'Fern', 'Fern/Cedar', 'Rowan', 'Poplar', 'Cedar')
"""

RESOLVE_COHORT = f"""
WITH {FORMS_CTE}
SELECT l.trial, l.patno, min(f.trialno) AS trialno, count(DISTINCT consent_id) AS n_forms,
       bool_or(EXISTS (FROM sequencing_manifest s WHERE s.patientid = f.patientid)) AS sequenced
FROM trial_links l JOIN forms f ON f.study = l.trial AND f.trialno = l.trialno
WHERE eligible AND l.patno IS NOT NULL
GROUP BY l.trial, l.patno
"""

RELEASED_VISITS = f"""
WITH {cohort()}
SELECT visit_id, trial, patno, timepoint, entered_at::DATE AS entered_on,
       {mid_month_date("assessdaten")} AS assessdate, {mid_month_date("fbcdaten")} AS fbcdate,
       weight, hb, plts, wbc, alclympcyt, mrdpct, iwcll, NULL::VARCHAR AS comments
FROM visits JOIN cohort USING (trial, patno)
"""

RELEASED_RANDOMISATIONS = f"""
WITH {cohort()}
SELECT trial, patno, year(dob)::INTEGER AS yobf03, sexf03, racef03, trialnof03
FROM randomisations JOIN cohort USING (trial, patno)
"""

WITHHELD_ROWS_BY_REASON = f"""
WITH {FORMS_CTE},
counted AS (
    SELECT table_name, trial, patno, count(*) AS n_rows
    FROM (SELECT 'randomisations' AS table_name, trial, patno FROM randomisations
          UNION ALL SELECT 'visits', trial, patno FROM visits
          UNION ALL SELECT 'deaths', trial, patno FROM deaths)
    GROUP BY ALL
)
SELECT table_name, c.trial, c.patno,
       CASE WHEN c.patno IS NULL THEN 'no_patno' WHEN count(l.trialno) = 0 THEN 'no_link'
            WHEN count(consent_id) = 0 THEN 'no_consent' ELSE 'not_eligible' END AS reason,
       n_rows
FROM counted c
LEFT JOIN trial_links l ON l.trial = c.trial AND l.patno = c.patno
LEFT JOIN forms f ON f.study = l.trial AND f.trialno = l.trialno
GROUP BY table_name, c.trial, c.patno, n_rows
HAVING bool_or(eligible) IS NOT TRUE
"""

COHORT_ATTRITION = f"""
WITH {FORMS_CTE},
samples AS (SELECT patientid AS id, path, {IS_GERMLINE_EXPR} AS germline FROM sequencing_manifest),
steps AS (
    SELECT *, patientid IN (SELECT id FROM samples) AS sequenced,
           patientid IN (SELECT id FROM samples WHERE path IS NOT NULL AND germline) AS germline,
           patientid IN (SELECT id FROM samples WHERE path IS NOT NULL AND NOT germline) AS tumour
    FROM forms
)
SELECT trial, grouping(trial) = 1 AS is_total, count(*) AS n_forms,
       count(*) FILTER (valid_consent OR patient_deceased) AS n_consented,
       count(*) FILTER (eligible) AS n_eligible,
       count(*) FILTER (eligible AND sequenced) AS n_sequenced,
       count(*) FILTER (eligible AND (germline OR tumour)) AS n_delivered,
       count(*) FILTER (eligible AND germline AND tumour) AS n_paired
FROM steps GROUP BY ROLLUP (trial)
"""

PARTICIPANT_COVERAGE = f"""
WITH {cohort()},
dated AS (SELECT trial, patno, visit_id, {mid_month_date("assessdaten")} AS day FROM visits),
gaps AS (
    SELECT *, date_diff('month', lag(day) OVER (PARTITION BY trial, patno ORDER BY day), day) AS gap
    FROM dated
)
SELECT trial, patno,
       EXISTS (FROM randomisations r WHERE r.trial = c.trial AND r.patno = c.patno)
           AS has_randomisation,
       EXISTS (FROM deaths d WHERE d.trial = c.trial AND d.patno = c.patno) AS has_death,
       count(DISTINCT visit_id) AS n_visits, min(day) AS first_assessed, max(day) AS last_assessed,
       max(nullif(gap, 0))::INTEGER AS longest_gap_months
FROM cohort c LEFT JOIN gaps USING (trial, patno)
GROUP BY c.trial, c.patno
"""

_TIMEPOINTS = ("3c", "end", "3m", "12m", "18m", "24m")
_PIVOT_COLUMNS = ", ".join(
    f"any_value({value}) FILTER (timepoint = '{timepoint}') AS {value}{timepoint}"
    for timepoint in _TIMEPOINTS
    for value in ("assessdate", "hb", "wbc")
)
VISITS_BY_TIMEPOINT = f"""
SELECT trial, patno, {_PIVOT_COLUMNS}
FROM (SELECT *, {mid_month_date("assessdaten")} AS assessdate FROM visits
      WHERE patno IS NOT NULL AND timepoint IN {_TIMEPOINTS}
      QUALIFY row_number() OVER (
          PARTITION BY trial, patno, timepoint ORDER BY entered_at DESC, visit_id DESC) = 1)
GROUP BY trial, patno
"""
