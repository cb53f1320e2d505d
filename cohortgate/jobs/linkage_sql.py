"""DuckDB SQL equivalents of :mod:`cohortgate.jobs.linkage`."""

from cohortgate.jobs.shared_sql import (
    FORMS_CTE,
    POPLAR_ROSTER_CTES,
    ROWAN_ROSTER_CTES,
    compose_trialno,
    join_eligible_roster,
    unpack_trialno,
)


def _normalize_letters(column: str) -> str:
    return f"nullif(upper(regexp_replace({column}, '[^A-Za-z]', '', 'g')), '')"


LINK_GENOMES = """
SELECT s.*, l.patno, l.trialno
FROM sequencing_manifest s
LEFT JOIN (FROM consent_manifest WHERE trial = 'Alder') c ON c.patientid = s.patientid
LEFT JOIN (FROM trial_links WHERE trial = 'Alder') l ON l.trialno = c.trialno
"""

HARVEST_IDENTIFIERS = f"""
WITH numbered AS (
    SELECT form, trial, personid,
           CASE trial WHEN 'Rowan' THEN {compose_trialno("hospitalsite", "patientno")}
                      WHEN 'Poplar' THEN {unpack_trialno("packed")} END AS trialno
    FROM (SELECT 'registration' AS form, regtrialno AS packed, * FROM registrations
          UNION ALL BY NAME SELECT 'baseline' AS form, patientno AS packed, * FROM baselines)
)
SELECT trial, personid, trialno, count(*) FILTER (form = 'registration') AS n_registrations,
       count(*) FILTER (form = 'baseline') AS n_baselines,
       count(*) OVER (PARTITION BY trial, personid) > 1
           OR count(*) OVER (PARTITION BY trial, trialno) > 1 AS ambiguous
FROM numbered WHERE personid IS NOT NULL AND trialno IS NOT NULL
GROUP BY trial, personid, trialno
"""

PARTICIPANT_MANIFEST = f"""
WITH {ROWAN_ROSTER_CTES}
SELECT trialno, personid, patientno, hospitalsite, consent_id, patientid, valid_consent,
       outstanding_consent_query, patient_deceased, partial_consent,
       EXISTS (FROM sequencing_manifest s WHERE s.patientid = r.patientid) AS in_genome_manifest,
       (valid_consent OR patient_deceased) AND NOT outstanding_consent_query AS export_to_research
FROM roster r
"""

COHORT_GENOMES = f"""
WITH {POPLAR_ROSTER_CTES}
SELECT * FROM {join_eligible_roster("sequencing_manifest", "patientid", "r.trialno, r.personid")}
"""

RECONCILE_IDENTIFIERS = f"""
WITH pairs AS (SELECT DISTINCT patientid, trialno FROM biobank_manifest),
sighted AS (
    SELECT consent_id, trial, patientid, trialno,
        EXISTS (FROM trial_links l WHERE l.trial = 'Alder' AND l.trialno = c.trialno) AS in_alder,
        EXISTS (FROM trial_links l WHERE l.trial = 'Birch' AND l.trialno = c.trialno) AS in_birch,
        EXISTS (FROM registrations r WHERE r.trial = 'Rowan'
                AND {compose_trialno("hospitalsite", "patientno")} = c.trialno) AS in_rowan,
        EXISTS (FROM registrations r WHERE r.trial = 'Poplar'
                AND {unpack_trialno("regtrialno")} = c.trialno) AS in_poplar
    FROM consent_manifest c
),
flagged AS (
    SELECT *, in_alder OR in_birch OR in_rowan OR in_poplar AS in_clinical,
        EXISTS (FROM pairs p WHERE p.patientid = c.patientid) AS patientid_in_biobank,
        EXISTS (FROM pairs p WHERE p.trialno = c.trialno) AS trialno_in_biobank,
        EXISTS (FROM sequencing_manifest s WHERE s.patientid = c.patientid) AS sequenced
    FROM sighted c
)
SELECT f.*,
    CASE concat(in_clinical::INT, patientid_in_biobank::INT,
                trialno_in_biobank::INT, sequenced::INT)
        WHEN '0101' THEN 'trialno_suspect' WHEN '1010' THEN 'patientid_suspect'
        WHEN '0110' THEN 'no_clinical_data' WHEN '0111' THEN 'no_clinical_data'
        WHEN '1111' THEN 'all_agree' WHEN '0000' THEN 'no_external_record'
        WHEN '0001' THEN 'sequenced_unlinked' WHEN '1001' THEN 'biobank_disagrees'
        WHEN '1011' THEN 'biobank_disagrees' WHEN '1101' THEN 'biobank_disagrees'
        WHEN '1000' THEN NULL ELSE 'partial_biobank_match' END AS category,
    a.trialno AS trialno_biobank, b.patientid AS patientid_biobank
FROM flagged f
LEFT JOIN pairs a ON a.patientid = f.patientid
LEFT JOIN pairs b ON b.trialno = f.trialno
"""

CROSSWALK_DISAGREEMENTS = """
WITH pairs AS (
    SELECT patientid AS patientid_biobank, trialno AS trialno_biobank, count(*) AS n_rows,
           min(origin) AS first_origin
    FROM biobank_manifest WHERE patientid IS NOT NULL AND trialno IS NOT NULL GROUP BY ALL
),
halves AS (
    SELECT *, 'patientid' AS agrees_on FROM consent_manifest
    JOIN pairs ON patientid = patientid_biobank WHERE trialno IS DISTINCT FROM trialno_biobank
    UNION ALL
    SELECT *, 'trialno' FROM consent_manifest
    JOIN pairs ON trialno = trialno_biobank WHERE patientid IS DISTINCT FROM patientid_biobank
)
SELECT consent_id, patientid_biobank, trialno_biobank, patientid, trialno, agrees_on, n_rows,
       first_origin,
       EXISTS (FROM pairs p WHERE p.patientid_biobank = h.patientid
               AND p.trialno_biobank = h.trialno) AS also_confirmed
FROM halves h
"""

INFER_LINK_BY_SUFFIX = """
WITH numbers AS (
    SELECT DISTINCT trialno,
           try_cast(regexp_extract(trialno, '-([0-9]{1,18})$', 1) AS BIGINT) AS ending
    FROM consent_manifest WHERE trial IN ('Fern', 'Fern/Cedar') AND trialno IS NOT NULL
),
clinical AS (
    SELECT patno FROM randomisations WHERE trial = 'Fern'
    UNION SELECT patno FROM visits WHERE trial = 'Fern'
),
judged AS (
    SELECT *, CASE WHEN ending IS NULL THEN 'malformed'
                   WHEN NOT EXISTS (FROM clinical WHERE patno = ending) THEN 'no_match'
                   WHEN count(*) OVER (PARTITION BY ending) > 1 THEN 'ambiguous'
                   ELSE 'linked' END AS outcome
    FROM numbers
)
SELECT trialno, outcome, CASE WHEN outcome = 'linked' THEN ending END AS patno
FROM judged ANTI JOIN (FROM trial_links WHERE trial = 'Fern') USING (trialno)
"""

CONFIRM_TRIALNO_BY_INITIALS = f"""
WITH {FORMS_CTE},
matched AS (
    SELECT consent_id, study, f.trialno, count(DISTINCT r.patno) AS n_candidates,
           CASE WHEN n_candidates = 1 THEN min(r.patno) END AS found
    FROM forms f
    LEFT JOIN randomisations r ON r.trial = f.study AND r.dob = f.form_dob
     AND {_normalize_letters("initf03")} = {_normalize_letters("form_initials")}
    WHERE study IN ('Alder', 'Birch', 'Fern')
      AND NOT EXISTS (FROM trial_links l WHERE l.trial = f.study AND l.trialno = f.trialno)
    GROUP BY consent_id, study, f.trialno
)
SELECT consent_id, trialno, n_candidates, found AS patno,
       (SELECT CASE WHEN count(DISTINCT l.trialno) = 1 THEN min(l.trialno) END
        FROM trial_links l WHERE l.trial = m.study AND l.patno = m.found) AS proposed_trialno
FROM matched m
"""

REPAIR_TRIALNO_FORMATS = f"""
WITH {FORMS_CTE},
parts AS (
    SELECT *, regexp_extract_all(trialno, '[0-9]{{1,9}}')::INTEGER[] AS numbers FROM forms f
    WHERE regexp_full_match(trialno, ' *[0-9]{{1,9}}[^[:alnum:]]+[0-9]{{1,9}} *')
      AND NOT EXISTS (FROM trial_links l WHERE l.trial = f.study AND l.trialno = f.trialno)
),
repaired AS (
    SELECT consent_id, study AS trial, trialno AS as_written,
           {compose_trialno("numbers[1]", "numbers[2]")} AS trialno, eligible
    FROM parts
)
SELECT *, EXISTS (FROM forms f WHERE f.study = r.trial AND f.trialno = r.trialno) AS already_claimed
FROM repaired r SEMI JOIN trial_links USING (trial, trialno)
"""

CHECK_LINKED_IDENTITIES = f"""
WITH {FORMS_CTE}
SELECT consent_id, l.trial, l.trialno, l.patno,
       bool_or({_normalize_letters("initf03")} = {_normalize_letters("form_initials")}) AS same_initials,
       bool_or(dob = form_dob) AS same_dob
FROM forms f
JOIN trial_links l ON l.trial = f.study AND l.trialno = f.trialno
JOIN randomisations r ON r.trial = l.trial AND r.patno = l.patno
WHERE eligible
GROUP BY consent_id, l.trial, l.trialno, l.patno
HAVING NOT same_initials OR NOT same_dob
"""

_CODE_POINTS = """regexp_extract_all(translate(trim(patientid, ' '),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '(?s).')"""
NEAR_PATIENTID_CANDIDATES = f"""
WITH orphans AS (
    SELECT DISTINCT patientid AS sequenced_id, {_CODE_POINTS} AS a
    FROM sequencing_manifest ANTI JOIN consent_manifest USING (patientid)
    WHERE patientid IS NOT NULL
),
known AS (
    SELECT DISTINCT patientid AS consent_patientid, {_CODE_POINTS} AS b
    FROM consent_manifest WHERE patientid IS NOT NULL
)
SELECT sequenced_id, consent_patientid, (a <> b)::INTEGER AS distance
FROM orphans JOIN known ON a[1] = b[1] OR a[-1] = b[-1] OR greatest(len(a), len(b)) <= 1
WHERE a = b OR list_bool_or(list_transform(
    range(greatest(len(a), len(b))),
    lambda n: a[1:n] = b[1:n]
         AND (a[n + 2:] = b[n + 2:] OR a[n + 1:] = b[n + 2:] OR a[n + 2:] = b[n + 1:])))
"""

_GRAPH_CTES = """pairings AS (
    SELECT 'patientid:' || patientid AS p, 'trialno:' || trialno AS t,
           CASE WHEN outstanding_consent_query THEN consent_id END AS queried
    FROM (FROM consent_manifest UNION ALL BY NAME FROM biobank_manifest)
),
ends AS (
    FROM (SELECT p AS node, t AS other, queried FROM pairings
          UNION SELECT t, p, queried FROM pairings)
    WHERE node IS NOT NULL
),
edges AS (SELECT DISTINCT node, other FROM ends WHERE other IS NOT NULL)"""
_IDENTIFIER_COLUMNS = (
    "split_part(node, ':', 1) AS id_kind, node[strpos(node, ':') + 1:] AS id_value"
)

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_GRAPH_CTES},
reach AS (
    SELECT node, node AS member FROM ends
    UNION SELECT r.node, e.other FROM reach r JOIN edges e ON e.node = r.member
)
SELECT {_IDENTIFIER_COLUMNS}, min(member) AS cluster_id,
       count(*) FILTER (member LIKE 'p%') AS n_patientids,
       count(*) FILTER (member LIKE 't%') AS n_trialnos,
       n_patientids > 1 OR n_trialnos > 1 AS tangled
FROM reach GROUP BY node
"""

CONSENT_QUERY_REACH = f"""
WITH RECURSIVE {_GRAPH_CTES},
reach(node, hops, consent_id) USING KEY (node) AS (
    SELECT node, 0, min(queried) FROM ends WHERE queried IS NOT NULL GROUP BY node
    UNION
    SELECT e.other, min(hops) + 1, min(consent_id) FROM reach r JOIN edges e ON e.node = r.node
    WHERE e.other NOT IN (SELECT node FROM recurring.reach) GROUP BY e.other
)
SELECT {_IDENTIFIER_COLUMNS}, hops, consent_id FROM reach
"""
