import pytest

from cohortgate.jobs import extracts, releases
from cohortgate.operators.exposure import ExposedFieldError, ExtractAudit, FieldPolicy
from cohortgate.sources.extracts import run_extracts
from tests.support import row_multiset, make_df, read_tsv_rows

POLICY = FieldPolicy(denied=["NHSNo", "compby"], year_only=["dob"])
SCHEMAS = {
    "p": "id long, NhsNo string, dob date, sex string",
    "f": "id long, seen string, form struct<hb double, compby string>",
}

# Each case is (query, source fields of its last column, whether that column is exposed).
CASES = [
    ("SELECT nhsno AS x FROM p", "p.nhsno", True),
    ("SELECT sex AS nhsno FROM p", "p.sex", False),
    ("SELECT NULL AS nhsno FROM p", "", False),
    ("SELECT * EXCEPT (dob, sex) FROM p", "p.nhsno", True),
    ("SELECT sha2(nhsno, 256) || sex FROM p", "p.nhsno p.sex", True),
    ("SELECT CASE WHEN nhsno LIKE '9%' THEN 1 END FROM p", "p.nhsno", True),
    ("SELECT month_to_date(seen) FROM f", "f.seen", False),
    ("SELECT month_to_date(nhsno) FROM p", "p.nhsno", True),
    ("SELECT nhsno AS a, upper(a) FROM p", "p.nhsno", True),
    ("SELECT b FROM p AS renamed(a, b, c, d)", "p.nhsno", True),
    ("WITH f AS (SELECT nhsno AS seen FROM p) SELECT seen FROM f", "p.nhsno", True),
    ("SELECT b.sex FROM p a JOIN p b ON a.nhsno = b.nhsno", "p.sex", False),
    ("SELECT b.nhsno FROM p a JOIN p b USING (id)", "p.nhsno", True),
    ("SELECT id FROM p FULL JOIN f USING (id)", "f.id p.id", False),
    ("SELECT seen FROM f UNION SELECT nhsno FROM p", "f.seen p.nhsno", True),
    ("SELECT seen FROM f INTERSECT SELECT nhsno FROM p", "f.seen p.nhsno", True),
    ("SELECT seen FROM f EXCEPT SELECT nhsno FROM p", "f.seen", False),
    (
        "SELECT (SELECT max(nhsno) FROM p WHERE p.id = f.id) FROM f",
        "f.id p.id p.nhsno",
        True,
    ),
    (
        "SELECT EXISTS (SELECT 1 FROM f WHERE seen = nhsno) FROM p",
        "f.seen p.nhsno",
        True,
    ),
    ("SELECT seen IN (SELECT nhsno FROM p) FROM f", "f.seen p.nhsno", True),
    ("SELECT x FROM p, LATERAL (SELECT nhsno AS x)", "p.nhsno", True),
    ("SELECT explode(split(nhsno, '')) FROM p", "p.nhsno", True),
    ("SELECT transform(array(1), n -> nhsno) FROM p", "p.nhsno", True),
    ("SELECT v FROM p UNPIVOT (v FOR k IN (sex, nhsno))", "p.nhsno p.sex", True),
    ("SELECT k FROM p UNPIVOT (v FOR k IN (sex, nhsno))", "", False),
    ("SELECT F FROM p PIVOT (max(nhsno) FOR sex IN ('F'))", "p.nhsno p.sex", True),
    ("SELECT nhsno FROM p GROUP BY ROLLUP (sex, nhsno)", "p.nhsno", True),
    ("SELECT count(*) FROM p GROUP BY nhsno", "", False),
    ("SELECT count(*) FILTER (WHERE nhsno > '5') FROM p", "p.nhsno", True),
    ("SELECT rank() OVER (PARTITION BY sex ORDER BY dob) FROM p", "p.dob p.sex", True),
    ("SELECT lag(sex) OVER (ORDER BY id) FROM p", "p.id p.sex", False),
    ("SELECT year(dob) FROM p", "p.dob", False),
    (
        "SELECT extract(YEAR FROM born) - 1900 FROM (SELECT dob AS born FROM p)",
        "p.dob",
        False,
    ),
    ("SELECT year(max(coalesce(timestamp(dob), now()))) FROM p", "p.dob", False),
    ("SELECT year(IF(sex = 'F', to_date(dob), NULL)) FROM p", "p.dob p.sex", False),
    ("SELECT trunc(dob, 'year') || date_format(dob, 'yyyy') FROM p", "p.dob", False),
    ("SELECT string(dob) AS yob FROM p", "p.dob", True),
    ("SELECT month(dob) FROM p", "p.dob", True),
    ("SELECT trunc(dob, 'month') FROM p", "p.dob", True),
    ("SELECT year(dob + 100) FROM p", "p.dob", True),
    ("SELECT year(dob) + day(dob) FROM p", "p.dob", True),
    ("SELECT year(IF(month(dob) = 1, dob, NULL)) FROM p", "p.dob", True),
    ("SELECT form.hb FROM f", "f.form.hb", False),
    ("SELECT form.* FROM f", "f.form.compby", True),
    ("SELECT form FROM f", "f.form.compby f.form.hb", True),
    (
        "SELECT CAST(form AS struct<a double, hb string>).hb FROM f",
        "f.form.compby f.form.hb",
        True,
    ),
    ("SELECT s.sex FROM (SELECT struct(*) AS s FROM p)", "p.sex", False),
    ("SELECT to_json(struct(id, nhsno)) FROM p", "p.id p.nhsno", True),
    (
        "SELECT code FROM p JOIN VALUES ('F', 2) AS codes(sex, code) USING (sex)",
        "",
        False,
    ),
    ("SELECT x FROM elsewhere", "(untraced).x", True),
]


@pytest.fixture(scope="module")
def tables(spark):
    make_df(spark, "x string", [("made up",)]).createOrReplaceTempView("elsewhere")
    yield {name: make_df(spark, schema, []) for name, schema in SCHEMAS.items()}
    spark.catalog.dropTempView("elsewhere")


def test_filter_only_fields_are_reported_without_failing_audit(spark, tables, tmp_path):
    (tmp_path / "q.sql").write_text(
        "SELECT id, id FROM p WHERE nhsno > '' ORDER BY year(dob), sex"
    )
    audit = ExtractAudit(spark, run_extracts(spark, str(tmp_path), tables), POLICY)
    audit.refuse_exposed()
    assert row_multiset(audit.row_conditions()) == row_multiset([("q", "p.nhsno")])
    assert row_multiset(
        audit.counted_columns().select("column_no", "n_values")
    ) == row_multiset([(1, 0), (2, 0)])


@pytest.mark.parametrize(
    "query",
    [
        "SELECT patno, nhsnof03 AS x FROM randomisations",
        "SELECT patno, sexf03 AS x FROM parquet.`{}/randomisations.parquet`",
    ],
)
def test_exposed_field_aborts_release_before_any_write(
    spark, small_dir, tmp_path, query
):
    extracts_dir = tmp_path / "extracts"
    output_dir = tmp_path / "releases"
    extracts_dir.mkdir()
    (extracts_dir / "born.sql").write_text(
        "SELECT patno, year(dob) AS yob FROM randomisations"
    )
    (extracts_dir / "leak.sql").write_text(query.format(small_dir))
    args = spark, small_dir, str(output_dir), None, str(extracts_dir)
    with pytest.raises(ExposedFieldError, match="leak.x uses"):
        releases.release_from_extract_folder(*args)
    assert not output_dir.exists()
    (extracts_dir / "leak.sql").write_text(
        "SELECT patno, sexf03 AS nhsnof03 FROM randomisations"
    )
    assert {
        row.outcome for row in releases.release_from_extract_folder(*args).collect()
    } == {"written"}


def test_edited_draft_extract_passes_audit_and_is_not_overwritten(
    spark, small_dir, tmp_path
):
    extracts_dir = tmp_path / "extracts"
    denylist_path = tmp_path / "denied.txt"
    denylist_path.write_text("InitF03\nracef03\n")

    def run_audit(run_name):
        output_dir = f"{tmp_path}/{run_name}"
        result_df = extracts.draft_and_audit_extracts(
            spark,
            small_dir,
            output_dir,
            str(extracts_dir),
            ["randomisations"],
            str(denylist_path),
        )
        flagged_columns = {
            row['"column_name"'].strip('"')
            for row in read_tsv_rows(f"{output_dir}/findings")
        }
        return flagged_columns, {row.releasable for row in result_df.collect()}

    assert run_audit("first") == ({"initf03", "dob", "racef03"}, {False})
    draft_path = extracts_dir / "randomisations.sql"
    edited_sql = (
        draft_path.read_text().replace("`initf03`,", "").replace("`racef03`,", "")
    )
    draft_path.write_text(edited_sql.replace("`dob`", "year(dob) AS yob"))
    assert run_audit("second") == (set(), {True})
