"""Warehouse loads, scorecard reshaping and plan properties on small hand-built inputs."""

import os

import pytest

from crmlake.plans import common, ingest, reports
from crmlake.plans.opportunities import recent_snapshot
from crmlake.sources import warehouse


def test_truncate_reload_keeps_last_load_and_definition(spark, tmp_path):
    target = warehouse.WarehouseTable(table="t_reload", path=str(tmp_path / "t_reload"))
    first = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None)], "id string, v string")
    warehouse.truncate_load(first, target)
    warehouse.truncate_load(first, target)
    assert sorted(warehouse.read_table(spark, target).collect(), key=str) == sorted(first.collect(), key=str)
    warehouse.truncate_load(spark.createDataFrame([], first.schema), target)
    assert warehouse.read_table(spark, target).count() == 0
    assert spark.catalog.tableExists("t_reload")


def test_guarded_append(spark, tmp_path):
    target = warehouse.WarehouseTable(table="t_append", path=str(tmp_path / "t_append"))
    empty = spark.createDataFrame([], "id string")
    assert warehouse.write_if_nonempty(empty, target) is False
    assert not spark.catalog.tableExists("t_append")
    rows = spark.createDataFrame([("x",), ("x",)], "id string")
    assert warehouse.write_if_nonempty(rows, target) and warehouse.write_if_nonempty(rows, target)
    assert warehouse.read_table(spark, target).count() == 4


def grid(spark, rows):
    # Invented scorecard tab in the export's positional layout.
    cols = ", ".join(f"c{i} string" for i in range(10))
    return spark.createDataFrame(rows, f"sheet string, row_no int, {cols}")


HEADER = [None, None, None, None, "True Positive Total", "False Positive Total", "False Negative Total", "Accuracy (Precision)", "Coverage (Recall)", "f1"]


def test_scorecard_reshaping(spark):
    rows = [
        ("s", 0, "Title", *[None] * 9),
        ("s", 1, *HEADER),
        ("s", 2, "Note", None, "Section", "Set", *[None] * 6),
        ("s", 3, "n1", None, "intro", "dev", "8", "2", "2", "0.8", "0.8", "0.8"),
        ("s", 4, None, None, "plan", "dev", "1", "1", "1", "0.5", "0.5", "0.5"),
        ("s", 5, "n2", None, "plan", "test", None, "3.0", None, "0", None, None),
    ]
    landed = ingest.land_scorecard(grid(spark, rows))
    got = sorted(tuple(r)[2:] for r in landed.collect())
    assert got == [
        ("n1", "intro", "dev", "8", "2", "2", "0.8", "0.8", "0.8"),
        ("n2", "plan", "test", "0", "3", "0", "0", "None", "None"),
    ]


def test_scorecard_fails_on_bad_count(spark):
    rows = [
        ("s", 1, *HEADER),
        ("s", 2, "Note", None, "Section", "Set", *[None] * 6),
        ("s", 3, "n1", None, "intro", "dev", "3.5", "2", "2", None, None, None),
    ]
    with pytest.raises(Exception, match="TP"):
        ingest.land_scorecard(grid(spark, rows)).collect()


def test_scorecard_fails_on_missing_count_column(spark):
    rows = [
        ("s", 1, *HEADER),
        ("s", 2, "Note", None, "Section", "Set", *[None] * 6),
        ("s", 3, "n1", None, "intro", "dev", None, "2", "2", None, None, None),
    ]
    with pytest.raises(Exception, match="TP"):
        ingest.land_scorecard(grid(spark, rows)).collect()


def test_filters_reach_the_scan(spark, sf):
    plan = recent_snapshot(spark, sf, "2026-12-31").select("Id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(LastModifiedDate,2026-12-24)" in plan
    from crmlake.plans.contacts import record_type_filter
    from crmlake.sources.lake import read_export

    raw = read_export(spark, sf, common.CONTACTS)
    plan = record_type_filter(raw, "0120000000000030BH").select("Id")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(RecordTypeId,0120000000000030BH)" in plan


def test_reports_have_full_width_and_no_python(spark, sf):
    report, _ = reports.report_opportunities(
        common.opportunities(spark, sf),
        common.lookup_table(spark, sf, common.USERS),
        common.lookup_table(spark, sf, common.RECORD_TYPES),
        common.lookup_table(spark, sf, common.ACCOUNTS),
        common.contacts(spark, sf),
        "2026-12-31",
    )
    assert len(report.columns) == 105
    kinds = [t for _, t in report.dtypes]
    assert (kinds.count("string"), kinds.count("float"), kinds.count("int"), kinds.count("date"), kinds.count("boolean"), kinds.count("timestamp")) == (69, 15, 11, 5, 4, 1)
    from crmlake.plans.contacts import provider_record_type_id
    from crmlake.sources.lake import read_export

    contacts, _ = reports.report_contacts(
        read_export(spark, sf, common.CONTACTS),
        common.lookup_table(spark, sf, common.ACCOUNTS),
        common.lookup_table(spark, sf, common.USERS),
        common.lookup_table(spark, sf, common.RECORD_TYPES),
        common.opportunities(spark, sf),
        provider_record_type_id(common.lookup_table(spark, sf, common.RECORD_TYPES)),
    )
    assert len(contacts.columns) == 180 and len(set(contacts.columns)) == 180
    assert dict(contacts.dtypes)["cis_yn"] == "int" and dict(contacts.dtypes)["contact_created_date"] == "date"
    for df in (report, contacts):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert os.environ["TEST_DATA_DIR"]
