"""The look-back deal report against its reference query."""

import datetime as dt

from checking import assert_same_rows, duck, rows_of_duck, rows_of_spark

from crmlake.plans import common
from crmlake.plans import opportunities as opp


def test_recent_deal_owners_matches_reference(spark, sf):
    got = opp.recent_deal_owners_job(spark, sf, as_of="2026-12-31")
    assert got.columns == ["opportunity_id", "opportunity_name", "account_name", "owner", "created_by", "amount", "createddate"]
    assert [t for _, t in got.dtypes] == ["string", "string", "string", "string", "string", "float", "date"]
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf), opp.RECENT_DEAL_OWNERS_SQL))


def test_run_date_never_comes_from_the_data(spark):
    assert common.run_date(spark, "2020-02-03") == "2020-02-03"
    assert common.run_date(spark) == "2026-12-31"  # the session setting
    spark.conf.unset("crmlake.as_of")
    try:
        assert common.run_date(spark) == str(dt.date.today())
    finally:
        spark.conf.set("crmlake.as_of", "2026-12-31")


def test_only_used_columns_are_read(spark, sf):
    plan = opp.lenient_int_fields_job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("__c") and "LastModifiedDate" not in plan.split("ReadSchema")[-1]
