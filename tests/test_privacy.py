"""Contact data requests and erasure, on rows made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from mailtrail.plans.privacy import contact_records, erase_contacts, write_contact_records
from tests.golden import A, A_BARE_UPPER, B, ts

FACTS = "contact_id string, at timestamp_ntz, note string, year int, month int"


@pytest.fixture
def tables(spark):
    january, february = ts("2024-01-15 10:00:00.000001"), ts("2024-02-01 00:00:00")
    facts = [(A, january, "", 2024, 1), (A_BARE_UPPER, january, None, 2024, 1), (B, january, 'a|"b"\nc', 2024, 1),
             (None, january, "nobody", 2024, 1), (B, february, "x", 2024, 2), (B, february, "x", 2024, 2)]
    return {"facts": spark.createDataFrame(facts, FACTS),
            "contacts": spark.createDataFrame([(A, january), (B, january)], "contact_id string, added_at timestamp_ntz")}


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "contact_id string")


def test_records_are_whole_and_one_folder_per_contact(spark, tables, tmp_path):
    named = {"facts": (tables["facts"], "at"), "contacts": (tables["contacts"], "added_at")}
    path = str(tmp_path / "requests")
    rows = write_contact_records(contact_records(named, _ids(spark, A.upper(), A, B, "unknown", None)), path).collect()
    assert sorted((r.contact_id, r.table_name) for r in rows) == [
        (A, "contacts"), (A, "facts"), (A, "facts"), (B, "contacts"), (B, "facts"), (B, "facts"), (B, "facts")]
    notes = {json.loads(r.record)["note"] for r in rows if (r.contact_id, r.table_name) == (A, "facts")}
    assert notes == {"", None}  # an empty value and a missing one differ
    folders = sorted(f for f in os.listdir(path) if f.startswith("contact="))
    assert folders == [f"contact={A}", f"contact={B}"]
    for folder, contact in zip(folders, (A, B)):
        parts = [f for f in os.listdir(f"{path}/{folder}") if f.endswith(".txt")]
        assert len(parts) == 1
        with open(f"{path}/{folder}/{parts[0]}", encoding="utf-8") as file:
            records = [json.loads(line) for line in file]
        assert len(records) == sum(r.contact_id == contact for r in rows)
        assert {r["record"]["contact_id"].replace("-", "").lower() for r in records} == {contact.replace("-", "")}
        assert all("10:00:00.000001" in (r["record"].get("at") or r["record"]["added_at"]) or contact == B for r in records)


def test_many_contacts_are_written_by_tasks_in_place(spark, tmp_path):
    """Files are not staged and moved one by one when the job ends, and odd ids get readable folders."""
    odd = ["a/b", "../c", "d=e%", "é", "f:g"]  # made up for the test
    ids = spark.createDataFrame([(i,) for i in odd], "id string").unionByName(spark.range(2000).selectExpr("concat('c', id) AS id"))
    records = ids.selectExpr("id AS contact_id", "'facts' AS table_name", "timestamp_ntz'2024-01-15 10:00:00' AS record_at",
                             "concat('{\"id\":\"', id, '\"}') AS record")
    path = str(tmp_path / "requests")
    assert write_contact_records(records, path).count() == 2005
    assert all(f.startswith("contact=") for f in os.listdir(path)) and len(os.listdir(path)) == 2005
    files = [f for _, _, names in os.walk(path) for f in names]
    assert len(files) == 2005  # one each, and nothing beside them
    read = {(r.contact, json.loads(r.value)["record"]["id"]) for r in spark.read.text(path).collect()}
    assert read == {(r.id, r.id) for r in ids.collect()}
    with pytest.raises(FileExistsError):
        write_contact_records(records, path)


def test_erased_contacts_are_gone_and_others_stay(spark, tables, tmp_path):
    counts = lambda df: sorted(((r.table_name, r.year, r.month, r.removed, r.kept) for r in df.collect()), key=str)
    root = str(tmp_path / "erased")
    assert counts(erase_contacts(tables, _ids(spark, A, "unknown", None), root)) == [
        ("contacts", None, None, 1, 1), ("facts", 2024, 1, 2, 2), ("facts", 2024, 2, 0, 2)]
    left = {name: spark.read.schema(t.schema).parquet(f"{root}/{name}") for name, t in tables.items()}
    expected = tables["facts"].filter(tables["facts"].contact_id.isNull() | (tables["facts"].contact_id == B))
    assert left["facts"].exceptAll(expected).count() == 0 and left["facts"].count() == 4
    again = counts(erase_contacts(left, _ids(spark, A), str(tmp_path / "again")))
    assert [c[3] for c in again] == [0, 0, 0]
    whole = counts(erase_contacts(left, _ids(spark, B), str(tmp_path / "all")))  # a month may lose all its rows
    assert ("facts", 2024, 2, 2, 0) in whole and ("contacts", None, None, 1, 0) in whole


def test_request_and_erasure_agree(spark, tables, tmp_path):
    ids = _ids(spark, B)
    records = contact_records({"facts": (tables["facts"], "at")}, ids).count()
    removed = erase_contacts({"facts": tables["facts"]}, ids, str(tmp_path / "erased")).agg({"removed": "sum"}).first()[0]
    assert records == removed == 3


def test_tables_without_the_erased_are_stored_small(spark, tables, tmp_path):
    import pyarrow.parquet as pq

    erase_contacts({"contacts": tables["contacts"]}, _ids(spark, A), str(tmp_path / "erased"))
    files = [f for f in (tmp_path / "erased" / "contacts").iterdir() if f.suffix == ".parquet"]
    groups = [pq.read_metadata(f) for f in files]
    assert {m.row_group(0).column(0).compression for m in groups if m.num_row_groups} == {"ZSTD"}
