"""DuckDB SQL equivalents of :mod:`cohortgate.jobs.privacy`."""

from cohortgate.jobs.shared_sql import (
    BIRTH_YEAR_EXPR,
    POPLAR_ROSTER_CTES,
    cohort,
    join_eligible_roster,
)

DEIDENTIFY_FORMS = f"""
SELECT 'registrations' AS table_name, personid, trial, patientno, hospitalsite, regtrialno,
       {BIRTH_YEAR_EXPR} AS regyob, regsex, comments, mhother
FROM registrations
UNION ALL BY NAME
SELECT 'baselines' AS table_name, * EXCLUDE (invname, compby) FROM baselines
"""

DENYLIST_CHECK = """
WITH listed AS (
    SELECT unnest(['CompBy', 'PatInitials', 'INVName', 'REGConsultant', 'REGCurrentSite',
                   'REGHospitalSite', 'RandCheckedBy', 'RandomisedBy', 'DTHInfSrc_Other',
                   'QL30Initials', 'NHSNo']) AS field_name
),
filled AS (
    SELECT 'registrations' AS form, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM registrations) ON COLUMNS(*))
    UNION ALL
    SELECT 'baselines', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM baselines) ON COLUMNS(*))
)
SELECT field_name, coalesce(list(form ORDER BY form) FILTER (form IS NOT NULL), []) AS table_names,
       coalesce(sum(value), 0)::BIGINT AS n_values, count(form) > 0 AS found
FROM listed LEFT JOIN filled ON lower(name) = lower(field_name)
GROUP BY field_name
"""

FREE_TEXT_VALUES = f"""
WITH {POPLAR_ROSTER_CTES}
SELECT 'registrations' AS table_name, comments, mhother, NULL::VARCHAR AS ct_node_spec
FROM {join_eligible_roster("registrations", "personid", trial="Poplar")}
UNION
SELECT 'baselines', comments, NULL, ct_node_spec
FROM {join_eligible_roster("baselines", "personid", trial="Poplar")}
"""

FREE_TEXT_IDENTIFIER_HITS = """
SELECT visit_id, entered_at, trial, patno,
       bool_or(contains(replace(comments, ' ', ''), nullif(replace(nhsnof03, ' ', ''), '')))
           IS TRUE AS has_health_number,
       bool_or(contains(comments, strftime(dob, '%d/%m/%Y'))
               OR contains(comments, strftime(dob, '%Y-%m-%d'))) IS TRUE AS has_birth_date
FROM visits JOIN randomisations USING (trial, patno)
GROUP BY visit_id, entered_at, trial, patno
HAVING has_health_number OR has_birth_date
"""

SMALL_GROUP_RISK = f"""
WITH {cohort()},
alike AS (
    SELECT trial, list(DISTINCT patno) AS members
    FROM randomisations JOIN cohort USING (trial, patno)
    GROUP BY trial, year(dob), sexf03, racef03
)
SELECT trial, len(members) AS group_size, count(*) AS n_groups,
       len(list_distinct(flatten(list(members)))) AS n_participants
FROM alike GROUP BY trial, group_size
"""

FREQUENT_COMMENTS = """
WITH phrases AS (
    SELECT translate(trim(comments, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS phrase
    FROM visits WHERE phrase <> ''
)
SELECT phrase, count(*) AS approx_rows
FROM phrases GROUP BY phrase HAVING 500 * count(*) >= (SELECT count(*) FROM phrases)
"""
