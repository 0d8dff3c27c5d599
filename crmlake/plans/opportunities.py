"""Opportunity jobs: typed reads of the snapshot, lookups, look-back window and rollups.

Each job comes in two forms: a DataFrame function over the snapshot tables, and a
``*_job(spark, folder)`` form that reads the exports of one folder. Reference SQL for the
checks sits beside each job as a ``*_SQL`` constant over the raw export tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parse import iso_prefix_date, iso_wall_timestamp, strict_date, to_bool, to_float, to_int
from crmlake.operators.joins import attr_name, lookup_join, role_lookups
from crmlake.operators.projection import layout_columns
from crmlake.plans import common, sqltext as S
from crmlake.plans.layouts import OPPORTUNITY_FIELDS, OPPORTUNITY_LOOKUPS, OPPORTUNITY_REPORT
from crmlake.sources.lake import read_export

OPP_LAKE_SQL = S.lake_select("crm_opportunities", OPPORTUNITY_FIELDS)
OPP_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({OPP_LAKE_SQL})"
USERS_SQL = "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name, NULLIF(Email, 'None') AS Email FROM crm_users"
ACCOUNTS_NAME_SQL = "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name FROM crm_accounts"
RECORD_TYPES_SQL = (
    "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name, "
    "NULLIF(DeveloperName, 'None') AS DeveloperName FROM crm_record_types"
)


def _is_true_text(c: str) -> Column:
    """True only for the exact text ``True`` (NULL counts as not true)."""
    return F.coalesce(F.col(c) == F.lit("True"), F.lit(False))


def _valid_amount(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


# --- look-back window -------------------------------------------------------------------


def recent_filter(df: DataFrame, as_of: str, days: int = 7, column: str = "LastModifiedDate") -> DataFrame:
    """Rows whose modification day (first 10 characters, strict ISO date) is on or after
    ``as_of - days``: days+1 calendar dates up to ``as_of`` plus every later date.

    The raw-text bound ``column >= 'yyyy-MM-dd'`` is implied by the date test (a valid
    ISO prefix on or after the cutoff sorts at or after the cutoff text), so adding it is
    exact and lets the Parquet scan skip row groups by their min/max statistics.
    """
    cutoff = _dt.date.fromisoformat(str(as_of)) - _dt.timedelta(days=days)
    return df.where((F.col(column) >= F.lit(cutoff.isoformat())) & (iso_prefix_date(column) >= F.lit(cutoff)))


def recent_snapshot(spark: SparkSession, folder: str, as_of: str, days: int = 7) -> DataFrame:
    """Opportunity snapshot rows inside the look-back window, read from an export folder.

    The raw-text bound is applied to the export before the marker is restored, where it
    still reaches the Parquet scan as a pushed filter (a restored column is a CASE
    expression the scan cannot evaluate); rows it keeps all have a modification value, so
    none is blank.
    """
    cutoff = _dt.date.fromisoformat(str(as_of)) - _dt.timedelta(days=days)
    recent = common.opportunities(spark, folder).where(F.col("LastModifiedDate") >= F.lit(cutoff.isoformat()))
    return recent_filter(recent, as_of, days)


def recent_window_filter(opps: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Opportunity id and modification day of rows inside the look-back window."""
    kept = recent_filter(opps, as_of, days)
    return kept.select(F.col("Id").alias("opportunity_id"), iso_prefix_date("LastModifiedDate").alias("modified_date"))


def recent_window_filter_job(spark: SparkSession, folder: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    as_of = common.run_date(spark, as_of)
    return recent_window_filter(recent_snapshot(spark, folder, as_of, days), as_of, days)


RECENT_WINDOW_FILTER_SQL = f"""
SELECT Id AS opportunity_id, {S.iso_prefix_date("LastModifiedDate")} AS modified_date
FROM ({OPP_LAKE_SQL}) o
WHERE {S.iso_prefix_date("LastModifiedDate")} >= DATE '2026-12-31' - INTERVAL 7 DAY
"""


# --- entry report -----------------------------------------------------------------------


def recent_deal_owners(opps: DataFrame, accounts: DataFrame, users: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Deals changed in the look-back window with account, owner and creator names and a
    typed amount; repeated export rows stay repeated."""
    recent = recent_filter(
        opps.select("Id", "Name", "AccountId", "OwnerId", "CreatedById", "Amount", "CreatedDate", "LastModifiedDate"),
        as_of,
        days,
    )
    joined = role_lookups(
        recent,
        {"accounts": accounts, "users": users},
        [
            ("account", "AccountId", "accounts", ("Name",)),
            ("owner", "OwnerId", "users", ("Name",)),
            ("creator", "CreatedById", "users", ("Name",)),
        ],
        spread_by=["Id"],
    )
    return joined.select(
        F.col("Id").alias("opportunity_id"),
        F.col("Name").alias("opportunity_name"),
        F.col(attr_name("account", "Name")).alias("account_name"),
        F.col(attr_name("owner", "Name")).alias("owner"),
        F.col(attr_name("creator", "Name")).alias("created_by"),
        to_float("Amount").alias("amount"),
        iso_prefix_date("CreatedDate").alias("createddate"),
    )


def recent_deal_owners_job(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    as_of = common.run_date(spark, as_of)
    return recent_deal_owners(
        recent_snapshot(spark, folder, as_of),
        common.lookup_table(spark, folder, common.ACCOUNTS),
        common.lookup_table(spark, folder, common.USERS),
        as_of,
    )


RECENT_DEAL_OWNERS_SQL = f"""
SELECT o.Id AS opportunity_id, o.Name AS opportunity_name, a.Name AS account_name,
       u.Name AS owner, u1.Name AS created_by, {S.to_float("o.Amount")} AS amount,
       {S.iso_prefix_date("o.CreatedDate")} AS createddate
FROM ({OPP_LAKE_SQL}) o
LEFT JOIN ({ACCOUNTS_NAME_SQL}) a ON o.AccountId = a.Id
LEFT JOIN ({USERS_SQL}) u ON o.OwnerId = u.Id
LEFT JOIN ({USERS_SQL}) u1 ON o.CreatedById = u1.Id
WHERE {S.iso_prefix_date("o.LastModifiedDate")} >= DATE '2026-12-31' - INTERVAL 7 DAY
"""


# --- typed reads ------------------------------------------------------------------------


def lenient_int_fields(opps: DataFrame) -> DataFrame:
    """Integer fields read leniently (fractions truncated toward zero)."""
    return opps.select(
        F.col("Id").alias("opportunity_id"),
        to_int("Opportunity_Age__c").alias("opportunity_age"),
        to_int("Users_Total__c").alias("total_users"),
        to_int("FiscalYear").alias("fiscalyear"),
    )


def lenient_float_fields(opps: DataFrame) -> DataFrame:
    """Money and ratio fields read as 32-bit floats."""
    return opps.select(
        F.col("Id").alias("opportunity_id"),
        to_float("Amount").alias("actual_ac_total_value_of_products"),
        to_float("Actual_ACV__c").alias("actual_acv"),
        to_float("Probability").alias("probability"),
    )


def lenient_bool_fields(opps: DataFrame) -> DataFrame:
    """Yes/no fields read as booleans."""
    return opps.select(
        F.col("Id").alias("opportunity_id"),
        to_bool("Competition_Present__c").alias("competition_present"),
        to_bool("Created_From_Lead__c").alias("created_from_lead"),
        to_bool("Travel_Expense_Covered__c").alias("travel_expense_covered"),
        to_bool("Actual_ACV_Approved_by_Finance__c").alias("actual_acv_approved_by_finance"),
    )


def strict_date_fields(opps: DataFrame) -> DataFrame:
    """Calendar-date fields read strictly as yyyy-MM-dd."""
    return opps.select(
        F.col("Id").alias("opportunity_id"),
        strict_date("CloseDate").alias("close_date"),
        strict_date("Ideal_Start_Date__c").alias("ideal_start_date"),
        strict_date("Next_Step_Due_Date__c").alias("next_step_due_date"),
        strict_date("Service_Order_Valid_Through__c").alias("service_order_valid_through"),
    )


def iso_prefix_dates(opps: DataFrame) -> DataFrame:
    """Calendar dates of the creation and modification timestamps."""
    return opps.select(
        F.col("Id").alias("opportunity_id"),
        iso_prefix_date("CreatedDate").alias("createddate"),
        iso_prefix_date("LastModifiedDate").alias("modified_date"),
    )


def iso_wall_timestamps(opps: DataFrame) -> DataFrame:
    """Modification timestamp as wall-clock time to the second."""
    return opps.select(
        F.col("Id").alias("opportunity_id"), iso_wall_timestamp("LastModifiedDate").alias("last_modified_date")
    )


def lenient_int_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_int_fields(common.opportunities(spark, folder))


def lenient_float_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_float_fields(common.opportunities(spark, folder))


def lenient_bool_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_bool_fields(common.opportunities(spark, folder))


def strict_date_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return strict_date_fields(common.opportunities(spark, folder))


def iso_prefix_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return iso_prefix_dates(common.opportunities(spark, folder))


def iso_wall_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    return iso_wall_timestamps(common.opportunities(spark, folder))


LENIENT_INT_FIELDS_SQL = f"""
SELECT Id AS opportunity_id, {S.to_int("Opportunity_Age__c")} AS opportunity_age,
       {S.to_int("Users_Total__c")} AS total_users, {S.to_int("FiscalYear")} AS fiscalyear
FROM ({OPP_LAKE_SQL}) o
"""
LENIENT_FLOAT_FIELDS_SQL = f"""
SELECT Id AS opportunity_id, {S.to_float("Amount")} AS actual_ac_total_value_of_products,
       {S.to_float("Actual_ACV__c")} AS actual_acv, {S.to_float("Probability")} AS probability
FROM ({OPP_LAKE_SQL}) o
"""
LENIENT_BOOL_FIELDS_SQL = f"""
SELECT Id AS opportunity_id, {S.to_bool("Competition_Present__c")} AS competition_present,
       {S.to_bool("Created_From_Lead__c")} AS created_from_lead,
       {S.to_bool("Travel_Expense_Covered__c")} AS travel_expense_covered,
       {S.to_bool("Actual_ACV_Approved_by_Finance__c")} AS actual_acv_approved_by_finance
FROM ({OPP_LAKE_SQL}) o
"""
STRICT_DATE_FIELDS_SQL = f"""
SELECT Id AS opportunity_id, {S.strict_date("CloseDate")} AS close_date,
       {S.strict_date("Ideal_Start_Date__c")} AS ideal_start_date,
       {S.strict_date("Next_Step_Due_Date__c")} AS next_step_due_date,
       {S.strict_date("Service_Order_Valid_Through__c")} AS service_order_valid_through
FROM ({OPP_LAKE_SQL}) o
"""
ISO_PREFIX_DATES_SQL = f"""
SELECT Id AS opportunity_id, {S.iso_prefix_date("CreatedDate")} AS createddate,
       {S.iso_prefix_date("LastModifiedDate")} AS modified_date
FROM ({OPP_LAKE_SQL}) o
"""
ISO_WALL_TIMESTAMPS_SQL = f"""
SELECT Id AS opportunity_id, {S.iso_wall_timestamp("LastModifiedDate")} AS last_modified_date
FROM ({OPP_LAKE_SQL}) o
"""


def typed_snapshot(opps: DataFrame) -> DataFrame:
    """Every snapshot row with the report's typed columns, the reference keys and the
    closed/won flags (exact text ``True``); no window and no lookups."""
    own = [entry for entry in OPPORTUNITY_REPORT if "." not in entry[1]]
    return opps.select(
        *layout_columns(own),
        F.col("AccountId").alias("account_id"),
        F.col("OwnerId").alias("owner_id"),
        F.col("RecordTypeId").alias("record_type_id"),
        F.col("CreatedById").alias("created_by_id"),
        F.col("LastModifiedById").alias("last_modified_by_id"),
        _is_true_text("IsClosed").alias("is_closed"),
        _is_true_text("IsWon").alias("is_won"),
    )


def opportunity_typed_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return typed_snapshot(common.opportunities(spark, folder))


def dedupe_opportunity_export(opps_raw: DataFrame) -> DataFrame:
    """One row per opportunity: blank rows and rows the paged export repeated removed."""
    return common.distinct_rows(common.lake_view(opps_raw))


def dedupe_opportunity_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_opportunity_export(read_export(spark, folder, common.OPPORTUNITIES))


# --- lookups ----------------------------------------------------------------------------


def _lookups(opps: DataFrame, dims: dict[str, DataFrame], roles: list[str]) -> DataFrame:
    chosen = [entry for entry in OPPORTUNITY_LOOKUPS if entry[0] in roles]
    return role_lookups(opps, dims, chosen, spread_by=["Id"])


def opportunity_user_roles(opps: DataFrame, users: DataFrame) -> DataFrame:
    """Owner, creator and last-modifier names of every opportunity row."""
    fks = ["Id", "OwnerId", "CreatedById", "LastModifiedById"]
    out = _lookups(opps.select(*fks), {"users": users}, ["owner", "creator", "modifier"])
    return out.select(
        F.col("Id").alias("opportunity_id"),
        F.col(attr_name("owner", "Name")).alias("opportunity_owner"),
        F.col(attr_name("creator", "Name")).alias("created_by"),
        F.col(attr_name("modifier", "Name")).alias("last_modified_by"),
    )


def opportunity_contact_roles(opps: DataFrame, contacts: DataFrame) -> DataFrame:
    """Billing, signer, customer-contact and outreach-primary contact names."""
    fks = ["Id", "Billing_Point_of_Contact__c", "Contract_Signer__c", "Customer_Point_of_Contact__c", "SalesLoft1__Primary_Contact__c"]
    out = _lookups(
        opps.select(*fks), {"contacts": contacts}, ["billing_contact", "signer", "customer_contact", "outreach_contact"]
    )
    return out.select(
        F.col("Id").alias("opportunity_id"),
        F.col(attr_name("billing_contact", "Name")).alias("billing_point_of_contact"),
        F.col(attr_name("signer", "Name")).alias("contract_signer"),
        F.col(attr_name("customer_contact", "Name")).alias("customer_point_of_contact"),
        F.col(attr_name("outreach_contact", "Name")).alias("salesloft_primary_contact"),
    )


def opportunity_account_record_type(opps: DataFrame, accounts: DataFrame, record_types: DataFrame) -> DataFrame:
    """Account name and record type name and developer name of every opportunity row."""
    out = _lookups(
        opps.select("Id", "AccountId", "RecordTypeId"),
        {"accounts": accounts, "record_types": record_types},
        ["account", "record_type"],
    )
    return out.select(
        F.col("Id").alias("opportunity_id"),
        F.col(attr_name("account", "Name")).alias("account_name"),
        F.col(attr_name("record_type", "Name")).alias("opportunity_record_type"),
        F.col(attr_name("record_type", "DeveloperName")).alias("opportunity_record_type_name"),
    )


def opportunity_user_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    return opportunity_user_roles(common.opportunities(spark, folder), common.lookup_table(spark, folder, common.USERS))


def opportunity_contact_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    return opportunity_contact_roles(common.opportunities(spark, folder), common.id_lookup(spark, folder, common.CONTACTS, ["Name"]))


def opportunity_account_record_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return opportunity_account_record_type(
        common.opportunities(spark, folder),
        common.lookup_table(spark, folder, common.ACCOUNTS),
        common.lookup_table(spark, folder, common.RECORD_TYPES),
    )


OPPORTUNITY_USER_ROLES_SQL = f"""
SELECT o.Id AS opportunity_id, u.Name AS opportunity_owner, u1.Name AS created_by, u2.Name AS last_modified_by
FROM ({OPP_LAKE_SQL}) o
LEFT JOIN ({USERS_SQL}) u ON o.OwnerId = u.Id
LEFT JOIN ({USERS_SQL}) u1 ON o.CreatedById = u1.Id
LEFT JOIN ({USERS_SQL}) u2 ON o.LastModifiedById = u2.Id
"""
OPPORTUNITY_ACCOUNT_RECORD_TYPE_SQL = f"""
SELECT o.Id AS opportunity_id, a.Name AS account_name, r.Name AS opportunity_record_type,
       r.DeveloperName AS opportunity_record_type_name
FROM ({OPP_LAKE_SQL}) o
LEFT JOIN ({ACCOUNTS_NAME_SQL}) a ON o.AccountId = a.Id
LEFT JOIN ({RECORD_TYPES_SQL}) r ON o.RecordTypeId = r.Id
"""


# --- rollups ----------------------------------------------------------------------------


def _typed_distinct(opps: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct export rows projected to ``fields`` before the shuffle that de-duplicates.

    Rows that repeat an ``Id`` are whole copies, so de-duplicating the projection (which
    always carries ``Id``) equals de-duplicating whole rows while shuffling far less.
    """
    return opps.select(*dict.fromkeys(["Id", *fields])).dropDuplicates()


def funnel_by_stage_quarter(opps: DataFrame) -> DataFrame:
    """Deal count, total value and probability-weighted value per fiscal year, quarter and stage."""
    rows = _typed_distinct(opps, ["FiscalYear", "FiscalQuarter", "StageName", "Amount", "Probability"])
    amount = to_float("Amount").cast("double")
    prob = to_float("Probability").cast("double")
    typed = rows.select(
        to_int("FiscalYear").alias("fiscalyear"),
        to_int("FiscalQuarter").alias("fiscalquarter"),
        F.col("StageName").alias("stage"),
        amount.alias("amount"),
        prob.alias("probability"),
    )
    ok_amount = _valid_amount(F.col("amount"))
    ok_both = ok_amount & _valid_amount(F.col("probability"))
    return typed.groupBy("fiscalyear", "fiscalquarter", "stage").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.sum(F.when(ok_amount, F.col("amount"))).alias("amount_total"),
        F.sum(F.when(ok_both, F.col("amount") * F.col("probability") / 100.0)).alias("weighted_total"),
    )


def funnel_by_stage_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_by_stage_quarter(common.opportunities(spark, folder))


_AMT = f"CAST({S.to_float('Amount')} AS DOUBLE)"
_PROB = f"CAST({S.to_float('Probability')} AS DOUBLE)"
FUNNEL_BY_STAGE_QUARTER_SQL = f"""
SELECT {S.to_int("FiscalYear")} AS fiscalyear, {S.to_int("FiscalQuarter")} AS fiscalquarter, StageName AS stage,
       COUNT(*) AS opportunities,
       SUM(CASE WHEN {_AMT} IS NOT NULL AND NOT isnan({_AMT}) THEN {_AMT} END) AS amount_total,
       SUM(CASE WHEN {_AMT} IS NOT NULL AND NOT isnan({_AMT}) AND {_PROB} IS NOT NULL AND NOT isnan({_PROB})
                THEN {_AMT} * {_PROB} / 100.0 END) AS weighted_total
FROM ({OPP_DISTINCT_SQL}) o
GROUP BY 1, 2, 3
"""


def owner_weighted_forecast(opps: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """Open deals closing on or after ``as_of`` per owner: count, weighted value, next close.

    Aggregates per owner before looking up the owner's name, so the join sees one row per
    owner instead of one per deal (and a hot owner is pre-aggregated map-side).
    """
    rows = _typed_distinct(opps, ["OwnerId", "IsClosed", "StageName", "CloseDate", "Forecasted_Revenue__c"])
    close = strict_date("CloseDate")
    weighted = to_float("Forecasted_Revenue__c").cast("double")
    open_rows = rows.where(~_is_true_text("IsClosed") & F.col("StageName").isNotNull() & (close >= F.lit(as_of).cast("date")))
    per_owner = open_rows.groupBy(F.col("OwnerId").alias("owner_id")).agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.sum(F.when(_valid_amount(weighted), weighted)).alias("weighted_acv"),
        F.min(close).alias("next_close"),
    )
    named = lookup_join(per_owner, users, "owner_id", "owner", ("Name",))
    return named.select(
        "owner_id", F.col(attr_name("owner", "Name")).alias("owner_name"), "open_deals", "weighted_acv", "next_close"
    )


def owner_weighted_forecast_job(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return owner_weighted_forecast(
        common.opportunities(spark, folder), common.lookup_table(spark, folder, common.USERS), common.run_date(spark, as_of)
    )


_W = f"CAST({S.to_float('Forecasted_Revenue__c')} AS DOUBLE)"
OWNER_WEIGHTED_FORECAST_SQL = f"""
SELECT o.OwnerId AS owner_id, u.Name AS owner_name, COUNT(*) AS open_deals,
       SUM(CASE WHEN {_W} IS NOT NULL AND NOT isnan({_W}) THEN {_W} END) AS weighted_acv,
       MIN({S.strict_date("CloseDate")}) AS next_close
FROM ({OPP_DISTINCT_SQL}) o
LEFT JOIN ({USERS_SQL}) u ON o.OwnerId = u.Id
WHERE coalesce(o.IsClosed = 'True', FALSE) = FALSE AND o.StageName IS NOT NULL
  AND {S.strict_date("CloseDate")} >= DATE '2026-12-31'
GROUP BY o.OwnerId, u.Name
"""


def won_lost_by_record_type(opps: DataFrame, record_types: DataFrame) -> DataFrame:
    """Closed deals, wins, win rate and won value per record type name and fiscal year."""
    rows = _typed_distinct(opps, ["RecordTypeId", "FiscalYear", "IsClosed", "IsWon", "Amount"])
    closed = rows.where(_is_true_text("IsClosed"))
    per_type = closed.groupBy("RecordTypeId", to_int("FiscalYear").alias("fiscalyear")).agg(
        F.count(F.lit(1)).alias("closed"),
        F.sum(F.when(_is_true_text("IsWon"), 1).otherwise(0)).alias("won"),
        F.sum(
            F.when(_is_true_text("IsWon") & _valid_amount(to_float("Amount")), to_float("Amount").cast("double"))
        ).alias("won_amount"),
    )
    named = lookup_join(per_type, record_types, "RecordTypeId", "record_type", ("Name",))
    out = named.groupBy(F.col(attr_name("record_type", "Name")).alias("record_type"), "fiscalyear").agg(
        F.sum("closed").alias("closed"), F.sum("won").alias("won"), F.sum("won_amount").alias("won_amount")
    )
    return out.select(
        "record_type",
        "fiscalyear",
        F.col("closed").cast("bigint").alias("closed"),
        F.col("won").cast("bigint").alias("won"),
        (F.col("won") / F.col("closed")).alias("win_rate"),
        "won_amount",
    )


def won_lost_by_record_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return won_lost_by_record_type(common.opportunities(spark, folder), common.lookup_table(spark, folder, common.RECORD_TYPES))


WON_LOST_BY_RECORD_TYPE_SQL = f"""
SELECT r.Name AS record_type, {S.to_int("o.FiscalYear")} AS fiscalyear, COUNT(*) AS closed,
       SUM(CASE WHEN o.IsWon = 'True' THEN 1 ELSE 0 END) AS won,
       SUM(CASE WHEN o.IsWon = 'True' THEN 1 ELSE 0 END) / COUNT(*) AS win_rate,
       SUM(CASE WHEN o.IsWon = 'True' AND {_AMT} IS NOT NULL AND NOT isnan({_AMT}) THEN {_AMT} END) AS won_amount
FROM ({OPP_DISTINCT_SQL}) o
LEFT JOIN ({RECORD_TYPES_SQL}) r ON o.RecordTypeId = r.Id
WHERE o.IsClosed = 'True'
GROUP BY 1, 2
"""


def account_opportunity_summary(opps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: deal count, open deals, total value and latest change; one extra row
    (account_id NULL) gathers deals whose account is missing or unknown.

    Deals are aggregated per AccountId first (map-side partial aggregation absorbs the hot
    enterprise account), so the join to accounts sees one row per account.
    """
    rows = _typed_distinct(opps, ["AccountId", "IsClosed", "Amount", "LastModifiedDate"])
    amount = to_float("Amount").cast("double")
    per_account = rows.groupBy(F.col("AccountId").alias("account_id")).agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.sum(F.when(_is_true_text("IsClosed"), 0).otherwise(1)).cast("bigint").alias("open_deals"),
        F.sum(F.when(_valid_amount(amount), amount)).alias("amount_total"),
        F.max(iso_wall_timestamp("LastModifiedDate")).alias("last_modified"),
    )
    known = accounts.select(F.col("Id").alias("account_id"), F.col("Name").alias("account_name"))
    matched = known.join(per_account, "account_id", "left").select(
        "account_id",
        "account_name",
        F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"),
        F.coalesce("open_deals", F.lit(0)).cast("bigint").alias("open_deals"),
        "amount_total",
        "last_modified",
    )
    orphans = per_account.join(known, "account_id", "left_anti").agg(
        F.sum("opportunities").cast("bigint").alias("opportunities"),
        F.sum("open_deals").cast("bigint").alias("open_deals"),
        F.sum("amount_total").alias("amount_total"),
        F.max("last_modified").alias("last_modified"),
    )
    orphan_row = orphans.where(F.col("opportunities") > 0).select(
        F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("string").alias("account_name"),
        "opportunities",
        "open_deals",
        "amount_total",
        "last_modified",
    )
    return matched.unionByName(orphan_row)


def account_opportunity_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_opportunity_summary(common.opportunities(spark, folder), common.lookup_table(spark, folder, common.ACCOUNTS))


ACCOUNT_OPPORTUNITY_SUMMARY_SQL = f"""
WITH o AS ({OPP_DISTINCT_SQL}),
a AS ({ACCOUNTS_NAME_SQL}),
t AS (SELECT o.*, CASE WHEN o.AccountId IN (SELECT Id FROM a) THEN o.AccountId END AS acct FROM o)
SELECT a.Id AS account_id, a.Name AS account_name, COUNT(t.Id) AS opportunities,
       COUNT(t.Id) - COALESCE(SUM(CASE WHEN t.IsClosed = 'True' THEN 1 ELSE 0 END), 0) AS open_deals,
       SUM(CASE WHEN {_AMT.replace('Amount', 't.Amount')} IS NOT NULL AND NOT isnan({_AMT.replace('Amount', 't.Amount')})
                THEN {_AMT.replace('Amount', 't.Amount')} END) AS amount_total,
       MAX({S.iso_wall_timestamp("t.LastModifiedDate")}) AS last_modified
FROM a LEFT JOIN t ON t.acct = a.Id
GROUP BY a.Id, a.Name
UNION ALL
SELECT NULL, NULL, COUNT(*), COUNT(*) - SUM(CASE WHEN IsClosed = 'True' THEN 1 ELSE 0 END),
       SUM(CASE WHEN {_AMT} IS NOT NULL AND NOT isnan({_AMT}) THEN {_AMT} END),
       MAX({S.iso_wall_timestamp("LastModifiedDate")})
FROM t WHERE acct IS NULL
HAVING COUNT(*) > 0
"""


def approx_amount_quantiles_by_stage(opps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of deal value per stage (rank error 1/accuracy)."""
    rows = _typed_distinct(opps, ["StageName", "Amount"])
    amount = to_float("Amount")
    valued = rows.select(F.col("StageName").alias("stage"), amount.alias("amount")).where(_valid_amount(F.col("amount")))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = valued.groupBy("stage").agg(F.count(F.lit(1)).alias("deals"), q.alias("q"))
    return agg.select("stage", "deals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_amount_quantiles_by_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_amount_quantiles_by_stage(common.opportunities(spark, folder))


_CONTACT_NAMES_SQL = "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name FROM crm_contacts WHERE Id IS NOT NULL"
OPPORTUNITY_CONTACT_ROLES_SQL = f"""
SELECT o.Id AS opportunity_id, c1.Name AS billing_point_of_contact, c2.Name AS contract_signer,
       c3.Name AS customer_point_of_contact, c4.Name AS salesloft_primary_contact
FROM ({OPP_LAKE_SQL}) o
LEFT JOIN ({_CONTACT_NAMES_SQL}) c1 ON o.Billing_Point_of_Contact__c = c1.Id
LEFT JOIN ({_CONTACT_NAMES_SQL}) c2 ON o.Contract_Signer__c = c2.Id
LEFT JOIN ({_CONTACT_NAMES_SQL}) c3 ON o.Customer_Point_of_Contact__c = c3.Id
LEFT JOIN ({_CONTACT_NAMES_SQL}) c4 ON o.SalesLoft1__Primary_Contact__c = c4.Id
"""

_SQL_READERS = {
    "text": lambda x: x,
    "int": S.to_int,
    "float": S.to_float,
    "bool": S.to_bool,
    "date": S.strict_date,
    "iso_date": S.iso_prefix_date,
    "iso_ts": S.iso_wall_timestamp,
}
_LOOKUP_SQL = {"users": USERS_SQL, "record_types": RECORD_TYPES_SQL, "accounts": ACCOUNTS_NAME_SQL, "contacts": _CONTACT_NAMES_SQL}


def _report_column_sql(source: str, kind: str) -> str:
    expr = source.replace(".", "_r.") if "." in source else f"o.{S.q(source)}"
    return _SQL_READERS[kind](expr)


REPORT_OPPORTUNITIES_SQL = (
    "SELECT "
    + ", ".join(f"{_report_column_sql(src, kind)} AS {S.q(out)}" for out, src, kind in OPPORTUNITY_REPORT)
    + f" FROM ({OPP_LAKE_SQL}) o "
    + " ".join(f"LEFT JOIN ({_LOOKUP_SQL[dim]}) {role}_r ON o.{S.q(fk)} = {role}_r.Id" for role, fk, dim, _ in OPPORTUNITY_LOOKUPS)
    + f" WHERE {S.iso_prefix_date('o.LastModifiedDate')} >= DATE '2026-12-31' - INTERVAL 7 DAY"
)

_TYPED_OWN = [entry for entry in OPPORTUNITY_REPORT if "." not in entry[1]]
OPPORTUNITY_TYPED_SNAPSHOT_SQL = (
    "SELECT "
    + ", ".join(f"{_report_column_sql(src, kind)} AS {S.q(out)}" for out, src, kind in _TYPED_OWN)
    + ", o.AccountId AS account_id, o.OwnerId AS owner_id, o.RecordTypeId AS record_type_id, o.CreatedById AS created_by_id,"
    + " o.LastModifiedById AS last_modified_by_id, coalesce(o.IsClosed = 'True', FALSE) AS is_closed,"
    + f" coalesce(o.IsWon = 'True', FALSE) AS is_won FROM ({OPP_LAKE_SQL}) o"
)
