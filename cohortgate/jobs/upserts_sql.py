"""DuckDB queries equivalent to the results of :mod:`cohortgate.jobs.upserts`."""

from cohortgate.jobs.shared_sql import (
    GENOME_BUILD_EXPR,
    CURRENT_CONSENT_CTES,
    LATEST_REPORT_LINES_CTE,
)

CONSENT_UPSERT = f"""
WITH {CURRENT_CONSENT_CTES}
SELECT consent_id, c.trial, c.patientid, c.trialno, c.valid_consent, c.outstanding_consent_query,
       c.patient_deceased, c.partial_consent, m.form_initials, m.form_dob,
       update_id AS last_update_id
FROM current_consent c LEFT JOIN consent_manifest m USING (consent_id)
"""

SEQUENCING_MANIFEST_UPSERT = f"""
WITH {LATEST_REPORT_LINES_CTE},
samples AS (SELECT DISTINCT patientid, sample_well, sample_id FROM sequencing_manifest)
SELECT s.*, r.* EXCLUDE (report_no, report_type, platekey), {GENOME_BUILD_EXPR} AS build,
       IF(EXISTS (FROM sequencing_manifest m
                  WHERE m.sample_well = s.sample_well AND m.deliveryid = r.deliveryid
                    AND m.patientid IS NOT DISTINCT FROM s.patientid
                    AND m.sample_id IS NOT DISTINCT FROM s.sample_id),
          'updated', 'inserted') AS change
FROM samples s JOIN last_lines r ON r.platekey = s.sample_well
UNION ALL
SELECT *, 'kept' FROM sequencing_manifest m
WHERE NOT EXISTS (FROM last_lines r WHERE r.platekey = m.sample_well
                  AND (m.deliveryid IS NULL OR m.deliveryid = r.deliveryid))
"""

VISIT_INSTALMENT_UPSERT = """
SELECT visit_id, trial, patno, timepoint, entered_at, assessdaten, hb,
       min(entered_at) OVER (PARTITION BY visit_id) AS first_entered_at,
       count(DISTINCT entered_at) OVER (PARTITION BY visit_id) AS n_versions
FROM visits
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY entered_at DESC) = 1
"""
