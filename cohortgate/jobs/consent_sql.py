"""DuckDB reference queries for :mod:`cohortgate.jobs.consent`."""

from cohortgate.jobs.shared_sql import ELIGIBLE_EXPR, FORMS_CTE, STUDY_EXPR

_VERSIONS_CTE = f"""versions AS (
    SELECT consent_id, changed_at, {STUDY_EXPR} AS study, trialno,
           CASE WHEN deleted THEN 'deleted' WHEN {ELIGIBLE_EXPR} THEN 'eligible'
                ELSE 'not_eligible' END AS state
    FROM (FROM consent_manifest UNION ALL BY NAME FROM consent_updates)
    QUALIFY row_number() OVER (PARTITION BY consent_id, changed_at ORDER BY update_id DESC) = 1
)"""
_CONSENT_HISTORY_WINDOW = "(PARTITION BY consent_id ORDER BY changed_at NULLS FIRST)"

CONSENT_CONFLICTS = f"""
WITH {FORMS_CTE}
SELECT study AS trial, key_name, key_value, count(*) FILTER (eligible) AS n_eligible,
       count(*) FILTER (NOT eligible) AS n_other,
       min(consent_id) FILTER (NOT eligible) AS first_other_id
FROM (UNPIVOT forms ON trialno, patientid INTO NAME key_name VALUE key_value)
WHERE study IS NOT NULL
GROUP BY study, key_name, key_value
HAVING n_eligible > 0 AND n_other > 0
"""

DECEASED_FLAG_CHECK = f"""
WITH {FORMS_CTE}
SELECT consent_id, f.trialno,
       CASE WHEN patient_deceased AND count(d.patno) = 0 THEN 'no_death_form'
            WHEN patient_deceased IS NOT TRUE AND count(d.patno) > 0 THEN 'flag_not_set'
       END AS finding,
       valid_consent IS NOT TRUE AND outstanding_consent_query IS FALSE AS decides_release
FROM forms f
JOIN trial_links l ON l.trial = f.study AND l.trialno = f.trialno AND l.patno IS NOT NULL
LEFT JOIN deaths d ON d.trial = l.trial AND d.patno = l.patno
WHERE study IN ('Alder', 'Birch', 'Fern')
GROUP BY consent_id, f.trialno, patient_deceased, valid_consent, outstanding_consent_query
HAVING finding IS NOT NULL
"""

CONSENT_HISTORY = f"""
WITH {_VERSIONS_CTE},
changes AS (FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER {_CONSENT_HISTORY_WINDOW})
SELECT consent_id, (row_number() OVER {_CONSENT_HISTORY_WINDOW})::INTEGER AS period_no, state,
       changed_at AS valid_from, lead(changed_at) OVER {_CONSENT_HISTORY_WINDOW} AS valid_to
FROM changes
"""

CONSENT_AT_ENTRY = f"""
WITH {_VERSIONS_CTE},
spans AS (SELECT *, lead(changed_at) OVER {_CONSENT_HISTORY_WINDOW} AS replaced_at FROM versions),
judged AS (
    SELECT trial, patno, entered_at, EXISTS (
        FROM spans s JOIN trial_links l ON l.trial = s.study AND l.trialno = s.trialno
        WHERE state = 'eligible' AND l.trial = v.trial AND l.patno = v.patno
          AND v.entered_at >= coalesce(changed_at, '-infinity')
          AND v.entered_at < coalesce(replaced_at, 'infinity')) AS covered
    FROM visits v WHERE patno IS NOT NULL
)
SELECT trial, patno, count(*) AS n_rows, count(*) FILTER (covered) AS n_covered,
       min(entered_at) FILTER (NOT covered) AS first_uncovered_at
FROM judged GROUP BY trial, patno
"""

COMPLETE_CONSENT_FROM_BIOBANK = """
WITH pairings AS (
    SELECT DISTINCT patientid, trialno FROM biobank_manifest
    WHERE patientid IS NOT NULL AND trialno <> '000-0000'
), sole AS (
    FROM pairings
    QUALIFY count(*) OVER (PARTITION BY patientid) = 1 AND count(*) OVER (PARTITION BY trialno) = 1
)
SELECT consent_id, trial, coalesce(c.patientid, n.patientid) AS patientid,
       coalesce(c.trialno, p.trialno) AS trialno,
       CASE WHEN c.patientid IS NOT NULL AND c.trialno IS NOT NULL THEN 'complete'
            WHEN c.patientid IS NULL AND c.trialno IS NULL THEN 'no_identifier'
            WHEN n.patientid IS NOT NULL THEN 'patientid_filled'
            WHEN p.trialno IS NOT NULL THEN 'trialno_filled'
            WHEN c.patientid IN (SELECT patientid FROM pairings)
              OR c.trialno IN (SELECT trialno FROM pairings) THEN 'ambiguous'
            ELSE 'no_pairing' END AS outcome
FROM consent_manifest c
LEFT JOIN sole p ON p.patientid = c.patientid LEFT JOIN sole n ON n.trialno = c.trialno
"""
