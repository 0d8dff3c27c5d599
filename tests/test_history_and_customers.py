"""Versions, month ends, idle deals, best records, retention, revenue and access review on
small made-up tables whose answers are worked out by hand."""

import datetime as dt

from checking import assert_same_rows, duck, rows_of_duck, rows_of_spark
from crmlake.plans import customers, history

UPDATES = """update_id long, opportunity_id string, op string, modified_at timestamp, stage_name string,
             amount double, probability double, close_date date, owner_id string"""


def at(month, day, hour=0):
    return dt.datetime(2026, month, day, hour)


def change(update_id, when, stage="Demo", amount=5.0, op="upsert"):
    return (update_id, "o", op, when, stage, amount, None, None, None)


def test_versions_end_at_changes_and_deletes(spark):
    rows = [
        change(1, at(1, 5)),
        change(2, at(1, 5), "Draft"),  # the same instant: the larger id counts
        change(3, at(1, 5, 1), "Draft", op="UPSERT"),  # changes nothing
        change(4, at(3, 2), "Draft", None),
        change(5, at(3, 9), op="Delete"),
        change(6, at(3, 10), op="delete"),
        change(7, at(4, 1), "Draft", None),
        change(7, at(4, 1), "Draft", None),  # delivered twice
    ]
    updates = spark.createDataFrame(rows, UPDATES)
    expected = [(at(1, 5), at(3, 2), 5.0), (at(3, 2), at(3, 9), None), (at(4, 1), None, None)]
    for width in (60, 3600, 10**9):
        versions = history.opportunity_dimension_history(updates, width)
        assert sorted(versions.select("valid_from", "valid_to", "amount").collect()) == expected
    months = history.open_deals_by_month_end(versions).collect()
    assert sorted(map(tuple, months)) == [
        (dt.date(2026, 1, 31), "Draft", 1, 5.0), (dt.date(2026, 2, 28), "Draft", 1, 5.0), (dt.date(2026, 4, 30), "Draft", 1, None),
    ]


def test_one_busy_opportunity_in_one_day(spark):
    start, stages = at(6, 1), ["Demo", "Demo", "Draft", "Closed Lost", None]
    rows = [change(i, start + dt.timedelta(seconds=37 * i), stages[i * i % 5], op="delete" if i % 11 == 0 else "upsert") for i in range(2000)]
    expected, live = [], None
    for _, _, op, when, stage, *_ in rows:
        if live and (op == "delete" or stage != live[1]):
            expected.append((live[0], when, live[1]))
            live = None
        if op != "delete" and not live:
            live = (when, stage)
    expected.append((live[0], None, live[1]))
    found = history.opportunity_dimension_history(spark.createDataFrame(rows, UPDATES)).orderBy("valid_from")
    assert [tuple(r) for r in found.select("valid_from", "valid_to", "stage_name").collect()] == expected


def test_idle_deals(spark):
    deals = [("fresh", "Demo", "u"), ("idle", None, "u"), ("never", "Demo", None), ("won", "Closed Won", "u")]
    deals = spark.createDataFrame([(i, s, 1.0, o) for i, s, o in deals], "opportunity_id string, stage_name string, amount double, owner_id string")
    calls = [("fresh", at(6, 2, 1)), ("idle", at(5, 1)), ("idle", at(6, 1)), ("idle", at(7, 1)), ("gone", at(1, 1))]
    calls = spark.createDataFrame(calls, "opportunity_id string, started_at timestamp")
    users = spark.createDataFrame([("u", "Ann")], "Id string, Name string")
    found = history.idle_open_deals(deals, calls, users, "2026-07-01").select("opportunity_id", "owner_name", "last_activity", "idle_days")
    assert {tuple(r) for r in found.collect()} == {("idle", "Ann", at(6, 1), 30), ("never", None, None, None)}


def test_best_record_takes_each_field_from_the_newest_contact(spark):
    rows = [
        ("a", "2026-01-01T00:00:00", "Old", "a@x", "1", None, "Heart"),
        ("b", "2026-02-01T00:00:00", "New", " ", None, None, "Skin"),
        ("c", None, "Undated", "c@x", "3", "acc", None),
        ("d", "2026-02-01T00:00:00", None, None, None, None, " Eye "),
        ("e", None, None, None, None, None, None),
    ]
    rows = spark.createDataFrame([*rows, rows[0]], "Id string, CreatedDate string, Name string, Email string, MobilePhone string, AccountId string, Specialty_Drop_Down__c string")
    clusters = spark.createDataFrame([(i, "a") for i in "abcd"], "contact_id string, cluster_id string")
    found = customers.contact_golden_records(rows, customers.contact_people(rows, clusters))
    assert {tuple(r) for r in found.collect()} == {("a", 4, "New", "a@x", "1", "acc", " Eye "), ("e", 1, None, None, None, None, None)}


def test_retention_and_revenue(spark):
    dates = [("1", "2026-01-10", None), ("2", "2026-01-31", "2026-02-01"), ("3", "2026-01-02", "2026-01-01"), ("4", "2026-04-01", None), ("5", "2026-1-1", None)]
    providers = spark.createDataFrame(dates, "Id string, Actual_Go_Live_date__c string, Churn_Date__c string")
    found = customers.provider_retention_cohorts(providers, "2026-03-15").collect()
    assert sorted(map(tuple, found)) == [(dt.date(2026, 1, 1), 0, 2, 2, 1.0), (dt.date(2026, 1, 1), 1, 2, 1, 0.5), (dt.date(2026, 1, 1), 2, 2, 1, 0.5)]

    fees = [("1", "2026-01-10", "2026-01-20", "10"), ("2", "2026-04-30", None, "7.5"), ("3", "2026-01-01", None, "nan"), ("4", "2026-06-01", None, "1")]
    billed = spark.createDataFrame([*fees, fees[0]], "Id string, Billing_Start_Date__c string, Billing_End_Date__c string, Total_Monthly_Fee__c string")
    found = customers.recurring_revenue_by_month(billed, "2026-05-31").collect()
    assert sorted((r[0].month, *r[1:]) for r in found) == [(1, 1, 10.0, 10.0, 0.0), (2, 0, 0.0, 0.0, 10.0), (3, 0, 0.0, 0.0, 0.0), (4, 1, 7.5, 7.5, 0.0), (5, 1, 7.5, 0.0, 0.0)]


def test_access_review(spark):
    names = ["ROE, Ann ", "Lee, Bo", "Nobody", " ", None]
    roster = spark.createDataFrame([("s", i, None, None, n) for i, n in enumerate(names)], "sheet string, row_no int, scribe_email string, ehr string, clinician_name string")
    rules = spark.createDataFrame([("Roe, Ann", 0), ("Roe, Ann", 1), ("Lee, Bo", 0), ("", 1), (None, 1)], "provider_full_name string, cis_yn int")
    found = customers.roster_access_review(roster, rules).orderBy("row_no").select("matches", "in_service", "finding").collect()
    assert [tuple(r) for r in found] == [(2, 1, "keep"), (1, 0, "withdraw")] + [(0, 0, "unknown")] * 3


def test_activities_take_the_stage_of_their_time(spark):
    versions = spark.createDataFrame(
        [("o", at(1, 5), at(3, 2), "Draft"), ("o", at(3, 2), at(3, 9), None), ("o", at(4, 1), None, "Demo")],
        "opportunity_id string, valid_from timestamp, valid_to timestamp, stage_name string",
    )
    times = [at(1, 4), at(1, 5), at(1, 5), at(3, 1, 23), at(3, 2), at(3, 9), at(3, 30), at(4, 1), at(12, 1)]
    rows = [(i, "o", "Call", when, None) for i, when in enumerate(times)] + [(90, "unknown", "Email", at(2, 1), 5)]
    activities = spark.createDataFrame(rows, "activity_id long, opportunity_id string, activity_type string, started_at timestamp, minutes int")
    draft, blank, demo, none = ("Draft", at(1, 5)), (None, at(3, 2)), ("Demo", at(4, 1)), (None, None)
    for width in (60, 86_400, 10**9):
        found = {r.activity_id: (r.stage_name, r.version_from) for r in history.activities_by_stage(activities, versions, width).collect()}
        assert found == dict(enumerate([none, draft, draft, draft, blank, none, none, demo, demo])) | {90: none}


def test_survival_counts_those_who_are_still_there(spark):
    rows = [
        ("2026-01-01", "2026-01-11"), ("2026-01-01", "2026-01-11"), ("2026-01-01", None), ("2026-12-26", None),
        ("2026-02-01", "2026-03-03"), ("2026-12-01", "2027-05-01"), ("2026-05-01", "2026-04-01"), ("2027-01-01", None), (None, None),
    ]
    providers = spark.createDataFrame(rows, "Actual_Go_Live_date__c string, Churn_Date__c string")
    found = [tuple(r) for r in customers.provider_survival(providers, "2026-12-31").orderBy("days").collect()]
    # Stays: 10 and 10 (left), 364, 5, 30 (left), 30; the last three rows do not count.
    assert [f[:3] for f in found] == [(10, 5, 2), (30, 3, 1)]
    assert [round(f[3], 9) for f in found] == [0.6, 0.4]
    everybody = customers.provider_survival(providers.where("Churn_Date__c like '2026-01%'"), "2026-12-31").collect()
    assert [tuple(r) for r in everybody] == [(10, 2, 2, 0.0)]


def test_activities_match_their_sql(spark, sf):
    found = history.activities_by_stage_job(spark, sf)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(sf), history.ACTIVITIES_BY_STAGE_SQL))
