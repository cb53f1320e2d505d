"""DuckDB SQL equivalents of :mod:`cohortgate.jobs.extracts`. Column lineage is hard-coded."""

from collections.abc import Mapping

from cohortgate.jobs.shared_sql import mid_month_date
from cohortgate.sources.tables import SCHEMAS

# (SQL expression, source columns, whether the column exposes identifying data)
ColumnLineage = tuple[str, list[str], bool]

_IDENTIFYING_COLUMNS = (
    "initf03",
    "nhsnof03",
    "dob",
    "compby",
    "comments",
    "deadcausoth",
)


def passthrough_lineage(table: str, *columns: str) -> dict[str, ColumnLineage]:
    """Return the lineage of columns selected unchanged, defaulting to all columns in the table."""
    columns = columns or [
        column_ddl.split()[0] for column_ddl in SCHEMAS[table].split(",")
    ]
    return {
        name: (name, [f"{table}.{name}"], name in _IDENTIFYING_COLUMNS)
        for name in columns
    }


def build_audit_query(
    extract_name: str, relation: str, lineage: Mapping[str, ColumnLineage]
) -> str:
    releasable = not any(exposed for _, _, exposed in lineage.values())
    return " UNION ALL ".join(
        f"""SELECT '{extract_name}' AS extract_name, '{name}' AS column_name,
                   {sources}::VARCHAR[] AS sources, {exposed} AS exposed,
                   {releasable} AS releasable, count({expr}) AS n_values
            FROM {relation}""" for name, (expr, sources, exposed) in lineage.items()
    )


DRAFT_AND_AUDIT_EXTRACTS = " UNION ALL ".join(
    build_audit_query(table, table, passthrough_lineage(table))
    for table in ("randomisations", "visits", "deaths", "trial_links")
)

_DEATH_LINEAGE = {
    **passthrough_lineage(
        "deaths",
        *"patno deadcaus deadcausdetail deaddisstat othtxdeath seccand".split(),
    ),
    "deaddate": (mid_month_date("deaddaten"), ["deaths.deaddaten"], False),
    "deadcausoth": ("NULL", [], False),
}
_RAND_LINEAGE = {
    **passthrough_lineage("randomisations", "patno", "sexf03", "racef03", "trialnof03"),
    "yobf03": ("dob", ["randomisations.dob"], False),
}
_TRIALNO_LINEAGE = {
    **passthrough_lineage("trial_links", "trialno", "patno"),
    "v5_addition": ("true", [], False),
}

AUDIT_EXTRACT_FOLDER = f"""
{build_audit_query("death", "deaths", _DEATH_LINEAGE)}
UNION ALL {build_audit_query("rand", "randomisations", _RAND_LINEAGE)}
UNION ALL {build_audit_query("trialno", "trial_links", _TRIALNO_LINEAGE)}
"""
