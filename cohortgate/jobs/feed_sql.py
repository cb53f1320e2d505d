"""DuckDB SQL equivalents of :mod:`cohortgate.jobs.feed`."""

from cohortgate.jobs.shared_sql import (
    BIRTH_YEAR_EXPR,
    IS_GERMLINE_EXPR,
    ROWAN_ROSTER_CTES,
    join_eligible_roster,
)

_RELEASE_CTES = f"""{ROWAN_ROSTER_CTES},
samples AS {join_eligible_roster("sequencing_manifest", "patientid")},
germline AS (FROM samples WHERE {IS_GERMLINE_EXPR}),
tumour AS (FROM samples WHERE NOT {IS_GERMLINE_EXPR}),
baseline AS {join_eligible_roster("baselines", "personid", trial="Rowan")}"""

FEED_PARTICIPANTS = f"""
WITH {ROWAN_ROSTER_CTES}
SELECT trialno AS individualId, 'RTH' AS center, regsex AS sex, {BIRTH_YEAR_EXPR} AS yearOfBirth,
       true AS primaryFindingConsent, true AS programmeConsent, true AS carrierStatusConsent,
       true AS secondaryFindingConsent
FROM {join_eligible_roster("registrations", "personid", trial="Rowan")}
"""

FEED_GERMLINE_SAMPLES = f"""
WITH {_RELEASE_CTES}
SELECT trialno AS individualId, sample_well AS sampleId, sample_id AS labSampleId,
       'RTH' AS LDPCode, 'SALIVA' AS source, 'ORAGENE' AS preparationMethod, 'DNA' AS product,
       'CLL' AS programmePhase, sample_sal_date AS clinicSampleDateTime
FROM germline LEFT JOIN baseline USING (trialno)
"""

FEED_TUMOUR_SAMPLES = f"""
WITH {_RELEASE_CTES}
SELECT trialno AS individualId, sample_well AS sampleId, sample_id AS labSampleId,
       'RTH' AS LDPCode, sample_id AS tumourId, 'CLL' AS programmePhase, 'HAEMONC' AS diseaseType,
       'CHRONIC_LYMPHOCYTIC_LEUKAEMIA' AS diseaseSubType, 'PRIMARY' AS tumourType,
       'BLOOD' AS source, 'EDTA' AS preparationMethod, 'NA' AS tissueSource,
       sample_40_date AS clinicSampleDateTime, bmt_cllcells AS tumourContent
FROM tumour LEFT JOIN baseline USING (trialno)
"""

INTERPRETATION_FEED = f"""
WITH {_RELEASE_CTES}
SELECT trialno AS individualId, g.sample_well AS germlineSampleId, t.sample_well AS tumourSampleId
FROM germline g FULL JOIN tumour t USING (trialno)
"""
