"""DuckDB SQL equivalents of the jobs in :mod:`cohortgate.jobs.sequencing`."""

from cohortgate.jobs.shared_sql import FORMS_CTE, IS_GERMLINE_EXPR

WELL_CONFLICTS = """
SELECT sample_well, sample_id, count(*) OVER (PARTITION BY sample_well) AS n_samples_in_well,
       count(*) OVER (PARTITION BY sample_id) AS n_wells_of_sample
FROM (SELECT DISTINCT sample_well, sample_id FROM sequencing_manifest WHERE sample_id IS NOT NULL)
QUALIFY n_samples_in_well > 1 OR n_wells_of_sample > 1
"""

SEQUENCING_PROGRESS = """
WITH plated AS (SELECT split_part(sample_well, '-', 1) AS plate, * FROM sequencing_manifest),
delivered AS (FROM plated WHERE path IS NOT NULL),
sizes AS (SELECT plate, max(bam_size) AS bytes FROM delivered GROUP BY plate, path)
SELECT plate, count(DISTINCT sample_well) AS n_wells,
       count(DISTINCT sample_well) FILTER (path IS NOT NULL) AS n_delivered,
       count(DISTINCT sample_well) FILTER (
           path IS NOT NULL AND build = 'b37'
           AND sample_well NOT IN (SELECT sample_well FROM delivered WHERE build = 'b38')
       ) AS n_b37_only,
       (SELECT coalesce(sum(bytes), 0) FROM sizes s WHERE s.plate = p.plate)::BIGINT AS total_bytes,
       max(delivery_date) FILTER (path IS NOT NULL) AS last_delivery
FROM plated p GROUP BY plate
"""

LATEST_DELIVERY = f"""
SELECT patientid, IF({IS_GERMLINE_EXPR}, 'germline', 'tumour') AS sample_kind, sample_well, deliveryid,
       delivery_date, path,
       count(DISTINCT path) OVER (PARTITION BY patientid, sample_kind) AS n_paths
FROM sequencing_manifest WHERE patientid IS NOT NULL AND path IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patientid, sample_kind
    ORDER BY delivery_date DESC NULLS LAST, deliveryid DESC NULLS LAST, sample_well DESC, path DESC
) = 1
"""

UNCONSENTED_GENOMES = f"""
WITH {FORMS_CTE},
held AS (
    SELECT patientid, count(*) AS n_paths, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT patientid, max(bam_size) AS bytes FROM sequencing_manifest
          WHERE path IS NOT NULL GROUP BY patientid, path)
    GROUP BY patientid
),
admitted AS (
    FROM forms WHERE eligible AND study IN ('Alder', 'Birch', 'Fern', 'Rowan', 'Poplar', 'Cedar')
)
SELECT patientid,
       CASE WHEN patientid IS NULL THEN 'no_patientid'
            WHEN patientid IN (SELECT patientid FROM forms WHERE eligible) THEN 'unknown_study'
            WHEN patientid IN (SELECT patientid FROM forms) THEN 'not_eligible'
            ELSE 'no_consent' END AS reason,
       n_paths, total_bytes
FROM held ANTI JOIN admitted USING (patientid)
"""
