from datetime import datetime

from cohortgate.operators import genomes
from cohortgate.plans import upserts
from cohortgate.sinks.store import TableStore
from cohortgate.sources.tables import TrialTables
from tests.support import (
    CONSENT_REFUSED,
    CONSENT_GIVEN,
    row_multiset,
    get_file_mtimes,
    make_df,
)


def test_late_arriving_stale_update_does_not_restore_deleted_form(spark, tmp_path):
    def make_update(update_id, consent_id, changed_year, arrived_year, deleted):
        return (
            update_id,
            consent_id,
            datetime(changed_year, 1, 1),
            datetime(arrived_year, 1, 1),
            deleted,
            "T",
        )

    manifest_df = make_df(
        spark,
        "consent_manifest",
        [{"consent_id": n, "form_initials": "AB", **CONSENT_GIVEN} for n in (1, 2)],
    )
    update_rows = [
        make_update(1, 1, 2018, 2018, True),
        make_update(2, 1, 2017, 2019, False),
        make_update(3, 2, 2018, 2018, True),
    ]
    store = TableStore(spark, str(tmp_path))
    assert upserts.apply_consent_edits(
        store, manifest_df, make_df(spark, "consent_updates", update_rows)
    ).isEmpty()

    updates_df = make_df(
        spark, "consent_updates", [*update_rows, make_update(4, 2, 2019, 2019, False)]
    )
    active_df = upserts.apply_consent_edits(store, manifest_df, updates_df)
    columns = ("consent_id", "valid_consent", "form_initials", "last_update_id")
    assert row_multiset(active_df.select(*columns)) == row_multiset(
        [(2, None, "AB", 4)]
    )
    mtimes_before = get_file_mtimes(tmp_path)
    upserts.apply_consent_edits(
        TableStore(spark, str(tmp_path)), manifest_df, updates_df
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_batches_merge_in_any_order_and_restart_applies_pending_batches(
    spark, tmp_path
):
    schema = "visit_id long, entered_at timestamp_ntz, hb double"
    end_of_2018 = datetime(2018, 12, 31, 23, 59, 59)
    start_of_2019 = datetime(2019, 1, 1)
    visits_df = make_df(
        spark,
        schema,
        [(1, end_of_2018, 9.0), (1, end_of_2018, 9.0), (1, start_of_2019, None)],
    )
    latest_batch = list(upserts.split_into_yearly_batches(visits_df, "entered_at"))[-1]
    upserts.merge_visit_batch(TableStore(spark, str(tmp_path)), latest_batch)

    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        assert row_multiset(
            upserts.apply_visit_batches(store, visits_df)
        ) == row_multiset([(1, start_of_2019, None, end_of_2018, 2)])
        assert [batch[:4] for batch in store.batches] == ["2019", "2018"]

    may_2019 = datetime(2019, 5, 1)
    extended_df = visits_df.union(
        make_df(spark, schema, [(1, may_2019, 7.0), (2, start_of_2019, 1.0)])
    )
    for _ in range(2):
        assert row_multiset(
            upserts.apply_visit_batches(store, extended_df)
        ) == row_multiset(
            [
                (1, may_2019, 7.0, end_of_2018, 3),
                (2, start_of_2019, 1.0, start_of_2019, 1),
            ]
        )
    same_size_df = make_df(spark, schema, [(3, start_of_2019, 2.0)])
    assert upserts.apply_visit_batches(store, same_size_df).count() == 3


def test_withdrawal_is_merged_when_batch_size_matches_earlier_batch(spark, tmp_path):
    def make_update_df(update_id, flags):
        timestamps = dict.fromkeys(
            ["changed_at", "arrived_at"], datetime(2019, update_id, 1)
        )
        row = {
            "update_id": update_id,
            "consent_id": 1,
            "deleted": False,
            **timestamps,
            **flags,
        }
        return make_df(spark, "consent_updates", [row])

    store = TableStore(spark, str(tmp_path))
    manifest_df = make_df(spark, "consent_manifest", [(1,)])
    assert (
        upserts.apply_consent_edits(
            store, manifest_df, make_update_df(1, CONSENT_GIVEN)
        )
        .first()
        .valid_consent
    )
    assert (
        not upserts.apply_consent_edits(
            store, manifest_df, make_update_df(2, CONSENT_REFUSED)
        )
        .first()
        .valid_consent
    )


def test_batch_names_differ_when_value_moves_to_null_column(spark):
    schema = "at timestamp_ntz, a boolean, b boolean"
    timestamp = datetime(2019, 1, 1)
    [batch_a], [batch_b] = (
        upserts.split_into_yearly_batches(make_df(spark, schema, [row]), "at")
        for row in [(timestamp, True, None), (timestamp, None, True)]
    )
    assert batch_a.name != batch_b.name


def test_delivery_report_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    tables = TrialTables(spark, awkward_dir)
    store = TableStore(spark, str(tmp_path))
    manifest_df = tables["sequencing_manifest"]
    report_df = tables["delivery_report"]
    merged_df = upserts.apply_delivery_report(store, manifest_df, report_df).drop(
        "change"
    )
    assert row_multiset(
        genomes.upsert_deliveries(merged_df, report_df).drop("change")
    ) == row_multiset(merged_df)
    rejection_reasons = {row.reason for row in store.read("set_aside").collect()}
    assert rejection_reasons == {"missing_key", "unknown_well"}
    mtimes_before = get_file_mtimes(tmp_path)
    upserts.apply_delivery_report(store, manifest_df, report_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rerun_loads_only_new_form_files_and_evolves_schema(spark, tmp_path):
    schema = "file_path string, form_name string, body string"
    initial_files = [("a", "doses", "PatNo\n1\n1|2\n"), ("empty", "doses", None)]
    store = TableStore(spark, str(tmp_path))
    upserts.load_form_files(store, make_df(spark, schema, initial_files))
    for _ in range(2):
        upserts.load_form_files(
            store,
            make_df(spark, schema, [*initial_files, ("b", "doses", "V|PATNO\nx|2")]),
        )
    assert store.version == 2
    assert row_multiset(
        store.read("form-doses").select("PatNo", "V", "file_path")
    ) == row_multiset([("1", None, "a"), ("2", "x", "b")])
    assert row_multiset(
        store.read("quarantine").select("file_path", "record_no")
    ) == row_multiset([("a", 2)])
