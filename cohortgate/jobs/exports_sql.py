"""DuckDB reference queries for :mod:`cohortgate.jobs.exports`."""


def replace_separators(column: str) -> str:
    return rf"regexp_replace({column}, '[\t\r\n]', ' ', 'g')"


def format_plain_number(column: str) -> str:
    """Build SQL that formats a double in fixed-point notation with up to 15 significant digits.

    Zero-pads the digits, inserts the decimal point according to the exponent, then trims the zeros.
    """
    scientific = f"printf('%.14e', abs({column}))"
    padded = f"(repeat('0', 400) || replace({scientific}[1:16], '.', '') || repeat('0', 400))"
    point_pos = f"(401 + split_part({scientific}, 'e', 2)::INTEGER)"
    text = f"rtrim(rtrim({padded}[1:{point_pos}] || '.' || {padded}[{point_pos} + 1:], '0'), '.')"
    return rf"""CASE WHEN isfinite({column})
        THEN IF({column} < 0, '-', '') || regexp_replace({text}, '^0*(\d)', '\1') ELSE '' END"""


def _format_quoted(column: str) -> str:
    return rf"""coalesce('"' || replace({replace_separators(column)}, '"', '\"') || '"', 'NA')"""


def _format_flag(column: str) -> str:
    return f"coalesce(upper({column}::VARCHAR), 'NA')"


WRITE_RELEASE_TSV = f"""
SELECT concat_ws(chr(9), visit_id, coalesce(patno::VARCHAR, ''), entered_at::DATE,
                 {format_plain_number("hb")}, {format_plain_number("mrdpct")},
                 coalesce(upper(comment_flagged::VARCHAR), ''),
                 coalesce({replace_separators("comments")}, '')) AS line
FROM visits
"""

WRITE_AUDIT_TSV = f"""
SELECT consent_id,
       concat_ws(chr(9), consent_id, {_format_quoted("trial")}, {_format_quoted("patientid")},
                 {_format_quoted("trialno")}, {_format_flag("valid_consent")},
                 {_format_flag("outstanding_consent_query")}, {_format_flag("patient_deceased")},
                 {_format_flag("partial_consent")}) AS line
FROM consent_manifest
"""

SORTED_EXPORT = """
SELECT row_number() OVER (ORDER BY trial, patno NULLS LAST, entered_at, visit_id) AS row_no,
       trial, patno, entered_at, visit_id
FROM visits
"""
