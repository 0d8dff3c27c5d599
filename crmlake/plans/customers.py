"""Jobs over people and customers: one best record per person, provider retention,
recurring revenue, and the review of record-system access.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlake.functions.parse import cast_date, strict_date, to_float, trim_ws
from crmlake.operators.cleaning import restore_nulls
from crmlake.operators.similar import similar_texts
from crmlake.plans import common, contacts, grids, ingest
from crmlake.plans import sqltext as S
from crmlake.plans.vocabulary import NULL_TOKEN, PROVIDER_RECORD_TYPE
from crmlake.session import scratch_path
from crmlake.sources.lake import lake_overwrite, lake_scan, read_export

#: Columns of a person's best record and the contact fields they come from.
PERSON_FIELDS = {
    "name": "Name",
    "email": "Email",
    "mobile_phone": "MobilePhone",
    "account_id": "AccountId",
    "specialty": "Specialty_Drop_Down__c",
}


def contact_people(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """``contact_id`` and ``person_id``: the contact's duplicate cluster, or the contact itself."""
    ids = rows.select(F.col("Id").alias("contact_id")).distinct()
    people = ids.join(clusters.select("contact_id", "cluster_id"), "contact_id", "left")
    return people.select("contact_id", F.coalesce("cluster_id", "contact_id").alias("person_id"))


def contact_golden_records(rows: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person; each field comes from the newest contact that has it filled.

    Contacts without a creation date are the oldest, and of equally new ones the larger Id
    counts. Each task keeps one candidate per person and field before the shuffle.
    """
    rows = rows.select("Id", "CreatedDate", *PERSON_FIELDS.values()).dropDuplicates().withColumn("created", cast_date("CreatedDate"))
    rows = rows.join(people, F.col("Id").eqNullSafe(F.col("contact_id")))
    newest = [
        F.max(F.when(trim_ws(field) != "", F.struct("created", "Id", field)))[field].alias(name) for name, field in PERSON_FIELDS.items()
    ]
    return rows.groupBy("person_id").agg(F.count("*").alias("records"), *newest)


def contact_golden_records_job(spark: SparkSession, folder: str, people_path: str | None = None) -> DataFrame:
    """Writes which contact is which person as a table of its own; returns the best records."""
    rows, path = common.contacts(spark, folder), people_path or scratch_path(spark, "contact-people")
    lake_overwrite(contact_people(rows, contacts.contact_duplicate_clusters(rows)), path)
    return contact_golden_records(rows, lake_scan(spark, path))


def _newest_sql(field: str) -> str:
    filled = f"FILTER (WHERE {S.trim_ws(field)} <> '')"
    return f"first({field} ORDER BY created DESC NULLS LAST, Id DESC) {filled}"


CONTACT_GOLDEN_RECORDS_SQL = f"""
WITH k AS ({contacts.CONTACT_DUPLICATE_CLUSTERS_SQL}),
c AS (SELECT d.*, coalesce(k.cluster_id, d.Id) AS person_id, n.contact_created_date AS created
      FROM ({contacts.CONTACT_DISTINCT_SQL}) d LEFT JOIN k ON k.contact_id = d.Id
      LEFT JOIN (SELECT DISTINCT * FROM ({contacts.CONTACT_CREATED_DATES_SQL})) n ON n.contact_id = d.Id)
SELECT person_id, COUNT(*) AS records, {', '.join(f'{_newest_sql(field)} AS {name}' for name, field in PERSON_FIELDS.items())}
FROM c GROUP BY person_id
"""


def _month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def _months(first: Column, last: Column) -> Column:
    """One row for each month from ``first`` to ``last``; none if ``last`` is earlier."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))))


def _served(providers: DataFrame, as_of: str) -> DataFrame:
    """``live`` and ``churn`` dates of the providers who went live by ``as_of``, and did not leave before that."""
    dated = providers.select(strict_date("Actual_Go_Live_date__c").alias("live"), strict_date("Churn_Date__c").alias("churn"))
    return dated.where((F.col("live") <= F.lit(as_of).cast("date")) & (F.col("churn").isNull() | (F.col("churn") >= F.col("live"))))


def provider_retention_cohorts(providers: DataFrame, as_of: str) -> DataFrame:
    """Share of the providers who went live in a month that is left after each further month.

    ``providers`` has ``Id`` and the go-live and churn texts, each contact once. Contacts
    are counted by both months first; only those counts are spread over the months.
    """
    today = F.lit(as_of).cast("date")
    counts = _served(providers, as_of).groupBy(_month("live").alias("cohort_month"), _month("churn").alias("churn_month")).agg(F.count("*").alias("n"))
    spread = counts.withColumn("month", _months(F.col("cohort_month"), _month(today)))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    left = F.when(F.col("churn_month").isNull() | (F.col("churn_month") > F.col("month")), F.col("n")).otherwise(0)
    cohorts = spread.groupBy("cohort_month", since).agg(F.sum("n").alias("providers"), F.sum(left).alias("retained"))
    return cohorts.withColumn("retention", F.col("retained") / F.col("providers"))


def _providers(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider contact once, with the texts of its dates."""
    record_type = contacts.provider_record_type_id(common.lookup_table(spark, folder, common.RECORD_TYPES))
    rows = read_export(spark, folder, common.CONTACTS, ["Id", "RecordTypeId", "Actual_Go_Live_date__c", "Churn_Date__c"])
    return contacts.record_type_filter(rows, record_type).dropDuplicates()


def provider_retention_cohorts_job(spark: SparkSession, folder: str, as_of: str | _dt.date | None = None) -> DataFrame:
    return provider_retention_cohorts(_providers(spark, folder), common.run_date(spark, as_of))


PROVIDER_RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT DISTINCT Id, {S.strict_date('Actual_Go_Live_date__c')} AS live, {S.strict_date('Churn_Date__c')} AS churn
           FROM ({contacts.CONTACT_LAKE_SQL}) c
           WHERE RecordTypeId = (SELECT min(Id) FROM crm_record_types WHERE DeveloperName = '{PROVIDER_RECORD_TYPE}')),
k AS (SELECT date_trunc('month', live)::DATE AS cohort_month, churn FROM p
      WHERE live <= DATE '2026-12-31' AND (churn IS NULL OR churn >= live)),
m AS (SELECT *, unnest(range(0, date_diff('month', cohort_month, DATE '2026-12-01') + 1)) AS since FROM k)
SELECT cohort_month, CAST(since AS INTEGER) AS months_since, COUNT(*) AS providers,
       COUNT(*) FILTER (WHERE churn IS NULL OR churn >= cohort_month + to_months(CAST(since + 1 AS INTEGER))) AS retained,
       COUNT(*) FILTER (WHERE churn IS NULL OR churn >= cohort_month + to_months(CAST(since + 1 AS INTEGER))) / COUNT(*) AS retention
FROM m GROUP BY 1, 2
"""


def provider_survival(providers: DataFrame, as_of: str) -> DataFrame:
    """Estimated share of providers who stay longer than a number of days after go-live.

    Providers who have not left by ``as_of`` count among those at risk for as long as they have
    stayed, so short histories do not look like departures. There is a row for each number of
    days after which somebody left. Stays are counted by length first, so the ordered sums run
    over one row for each day of the longest stay at most.
    """
    today = F.lit(as_of).cast("date")
    gone = F.coalesce(F.col("churn") <= today, F.lit(False))
    days = F.datediff(F.when(gone, F.col("churn")).otherwise(today), "live")
    stays = _served(providers, as_of).groupBy(days.alias("days")).agg(F.count("*").alias("n"), F.count_if(gone).alias("departed"))
    longer = Window.orderBy(F.desc("days"))
    stays = stays.withColumn("at_risk", F.sum("n").over(longer)).where("departed > 0")
    # A product as a sum of logarithms; the logarithm of 0 is null, and everybody is gone then.
    left = F.ln(F.nullif(F.col("at_risk") - F.col("departed"), F.lit(0)) / F.col("at_risk"))
    surviving = F.when(left.isNull(), 0.0).otherwise(F.exp(F.sum(left).over(Window.orderBy("days"))))
    return stays.select("days", "at_risk", "departed", surviving.alias("surviving"))


def provider_survival_job(spark: SparkSession, folder: str, as_of: str | _dt.date | None = None) -> DataFrame:
    return provider_survival(_providers(spark, folder), common.run_date(spark, as_of))


def recurring_revenue_by_month(rows: DataFrame, as_of: str) -> DataFrame:
    """Billed contacts and their monthly fees, with what each month gained and lost.

    A contact pays its whole fee in every month that its billing period touches. Fees are
    summed by first and last month before they are spread over the months between.
    """
    today = F.lit(as_of).cast("date")
    fields = ["Billing_Start_Date__c", "Billing_End_Date__c", "Total_Monthly_Fee__c"]
    billed = rows.select("Id", *fields).dropDuplicates().select(
        strict_date(fields[0]).alias("start"), strict_date(fields[1]).alias("end"), to_float(fields[2], "double").alias("fee")
    )
    finite = ~F.isnan("fee") & (F.abs("fee") != float("inf"))
    billed = billed.where(finite & (F.col("start") <= today) & (F.col("end").isNull() | (F.col("end") >= F.col("start"))))
    periods = billed.groupBy(_month("start").alias("first"), _month("end").alias("last")).agg(F.count("*").alias("n"), F.sum("fee").alias("fee"))
    # The month after the last one is where the fee is lost.
    until = F.least(F.add_months("last", 1), _month(today))
    spread = periods.withColumn("month", _months(F.col("first"), until))
    ended = F.coalesce(F.col("month") > F.col("last"), F.lit(False))

    def total(condition: Column, value: str) -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    months = spread.groupBy("month").agg(
        total(~ended, "n").alias("contacts"),
        total(~ended, "fee").alias("revenue"),
        total(F.col("month") == F.col("first"), "fee").alias("gained"),
        total(ended, "fee").alias("lost"),
    )
    every = periods.agg(F.min("first").alias("first")).select(_months(F.col("first"), _month(today)).alias("month"))
    return every.join(months, "month", "left").na.fill(0)


def recurring_revenue_by_month_job(spark: SparkSession, folder: str, as_of: str | _dt.date | None = None) -> DataFrame:
    return recurring_revenue_by_month(common.contacts(spark, folder), common.run_date(spark, as_of))


RECURRING_REVENUE_BY_MONTH_SQL = f"""
WITH b AS (SELECT DISTINCT Id, {S.strict_date('Billing_Start_Date__c')} AS s, {S.strict_date('Billing_End_Date__c')} AS e,
                  {S.to_float('Total_Monthly_Fee__c', 'DOUBLE')} AS fee FROM ({contacts.CONTACT_LAKE_SQL}) c),
p AS (SELECT date_trunc('month', s)::DATE AS s, date_trunc('month', e)::DATE AS e, fee FROM b
      WHERE isfinite(fee) AND s <= DATE '2026-12-31' AND (e IS NULL OR e >= s)),
m AS (SELECT unnest(generate_series(min(s)::TIMESTAMP, TIMESTAMP '2026-12-01', INTERVAL 1 MONTH))::DATE AS month FROM p)
SELECT month, COUNT(*) FILTER (WHERE e IS NULL OR e >= month) AS contacts,
       coalesce(SUM(fee) FILTER (WHERE e IS NULL OR e >= month), 0) AS revenue,
       coalesce(SUM(fee) FILTER (WHERE s = month), 0) AS gained,
       coalesce(SUM(fee) FILTER (WHERE e = month - INTERVAL 1 MONTH), 0) AS lost
FROM m JOIN p ON s <= month GROUP BY month
"""


def roster_access_review(roster: DataFrame, rules: DataFrame) -> DataFrame:
    """Each roster row with how many contacts bear its clinician's name and are in service.

    ``finding`` is ``unknown`` without such a contact, ``keep`` if one is in service, else
    ``withdraw``. Names compare without case and outer white space; blank ones match nothing.
    Contacts are counted per name first, so a common name costs one row in the join.
    """
    named = rules.withColumn("person", F.lower(trim_ws("provider_full_name"))).where("person != ''").groupBy("person")
    named = named.agg(F.count("*").alias("matches"), F.count_if(F.col("cis_yn") == 1).alias("in_service"))
    found = roster.withColumn("person", F.lower(trim_ws("clinician_name"))).join(named, "person", "left").na.fill(0, ["matches", "in_service"])
    finding = F.when(F.col("matches") == 0, "unknown").when(F.col("in_service") > 0, "keep").otherwise("withdraw")
    return found.select("sheet", "row_no", "scribe_email", "ehr", "clinician_name", "matches", "in_service", finding.alias("finding"))


def roster_access_review_job(spark: SparkSession, folder: str, withdraw_path: str | None = None) -> DataFrame:
    """Writes the rows to withdraw as a table of their own; returns all rows."""
    roster = restore_nulls(ingest.ingest_access_roster_job(spark, folder), NULL_TOKEN)
    review = roster_access_review(roster, contacts.contact_rules_all_types(common.contacts(spark, folder)))
    lake_overwrite(review.where("finding = 'withdraw'"), withdraw_path or scratch_path(spark, "access-to-withdraw"))
    return review


ROSTER_ACCESS_REVIEW_SQL = f"""
WITH n AS (SELECT lower({S.trim_ws('provider_full_name')}) AS person, COUNT(*) AS matches, COUNT(*) FILTER (WHERE cis_yn = 1) AS in_service
           FROM ({contacts.CONTACT_RULES_ALL_TYPES_SQL}) GROUP BY 1)
SELECT sheet, row_no, scribe_email, ehr, clinician_name, coalesce(matches, 0) AS matches, coalesce(in_service, 0) AS in_service,
       CASE WHEN matches IS NULL THEN 'unknown' WHEN in_service > 0 THEN 'keep' ELSE 'withdraw' END AS finding
FROM ({grids.ROSTER_LAKE_SQL}) r LEFT JOIN n ON person <> '' AND person = lower({S.trim_ws('clinician_name')})
"""


def roster_name_matches(roster: DataFrame, names: DataFrame, distance: int = 2) -> DataFrame:
    """Providers that an unknown clinician name of the access roster may mean.

    ``names`` are the rows of ``provider_display_names``. Names compare without case and outer white
    space; blank ones are left out. A roster name is unknown if no provider bears it. It gets a row
    for every provider name that takes at most ``distance`` inserted, deleted or replaced characters,
    or one row without a provider. Both sides are counted by name first, so a name costs the same
    however often it occurs.
    """

    def counted(rows: DataFrame, column: str, name: str, count: str) -> DataFrame:
        return rows.select(F.lower(trim_ws(column)).alias(name)).where(F.col(name) != "").groupBy(name).agg(F.count("*").alias(count))

    providers = counted(names, "provider_full_name", "provider_name", "contacts")
    unknown = counted(roster, "clinician_name", "clinician_name", "roster_rows")
    unknown = unknown.join(providers, F.col("clinician_name") == F.col("provider_name"), "left_anti")
    pairs = similar_texts(unknown.select("clinician_name"), providers.select("provider_name"), distance)
    found = unknown.join(pairs.join(providers, "provider_name"), "clinician_name", "left").na.fill(0, ["contacts"])
    return found.select("clinician_name", "provider_name", "distance", "roster_rows", "contacts")
