"""The three warehouse reports and their loads.

* access roster: 11 text columns, truncate-and-reload (reruns replace the rows);
* opportunities: deals modified in the look-back window, nine lookups, 105 typed
  columns, appended only when there are rows;
* provider contacts: one record type, account/opportunity/user lookups and the five
  rule columns, 180 columns, appended only when there are rows.

The ``*_job`` forms load into a catalog table kept under the shared workspace folder and
return the table as read back; pass a ``WarehouseTable`` with a JDBC ``url`` to load a
relational warehouse instead.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crmlake.functions.parse import ident
from crmlake.functions.rules import text_literal
from crmlake.operators.cleaning import restore_nulls
from crmlake.operators.joins import attr_name, lookup_join, role_lookups
from crmlake.operators.projection import layout_sql, project_layout
from crmlake.plans import common, contacts as contact_jobs, grids
from crmlake.plans.layouts import CONTACT_REPORT_FIELDS, CONTACT_USER_LOOKUPS, OPPORTUNITY_LOOKUPS, OPPORTUNITY_REPORT
from crmlake.plans.opportunities import recent_filter, recent_snapshot
from crmlake.plans.vocabulary import NULL_TOKEN
from crmlake.session import scratch_path
from crmlake.sources import warehouse
from crmlake.sources.lake import lake_scan, read_export

log = logging.getLogger(__name__)


def _workspace_table(spark: SparkSession, name: str) -> warehouse.WarehouseTable:
    path = scratch_path(spark, name)
    table = f"{name}_{path.rsplit('-', 1)[-1]}"
    return warehouse.WarehouseTable(table=table, path=path)


def _read_or_empty(spark: SparkSession, target: warehouse.WarehouseTable, like: DataFrame) -> DataFrame:
    if target.url or spark.catalog.tableExists(target.table):
        return warehouse.read_table(spark, target)
    return spark.createDataFrame([], like.schema)


# --- access roster ----------------------------------------------------------------------


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> list:
    """The first ``n`` rows (in ``order_by`` order when given) brought to the driver."""
    return (df.orderBy(*order_by) if order_by else df).limit(n).collect()


def report_access_roster_job(
    spark: SparkSession, folder: str, target: warehouse.WarehouseTable | None = None
) -> DataFrame:
    """Reload the access-roster warehouse table from the landed roster and log a preview."""
    roster = grids.landed_roster(read_export(spark, folder, common.ROSTER_GRID))
    report = grids.report_access_roster(roster)
    target = target or _workspace_table(spark, "import_access_roster")
    warehouse.truncate_load(report, target)
    loaded = warehouse.read_table(spark, target)
    for row in preview(loaded, 10, ["id", "first_name", "last_name"]):
        log.info("access roster preview: %s", row)
    return loaded


def warehouse_truncate_reload_job(
    spark: SparkSession, folder: str, loads: int = 2, target: warehouse.WarehouseTable | None = None
) -> DataFrame:
    """Load the access-roster report ``loads`` times; the table holds only the last load."""
    roster = grids.landed_roster(read_export(spark, folder, common.ROSTER_GRID))
    report = grids.report_access_roster(roster)
    target = target or _workspace_table(spark, "access_roster_reload")
    for _ in range(loads):
        warehouse.truncate_load(report, target)
    return warehouse.read_table(spark, target)


# --- opportunities ----------------------------------------------------------------------


def report_opportunities(
    opps: DataFrame,
    users: DataFrame,
    record_types: DataFrame,
    accounts: DataFrame,
    contacts: DataFrame,
    as_of: str,
    days: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The 105-column report of deals modified in the look-back window.

    Returns ``(report, recent)``; ``recent`` is the filtered fact table, whose emptiness
    equals the report's (left joins never drop rows), for a cheap guard before loading.
    The window filter runs before the nine lookups, and on the raw text as well, so it
    reaches the Parquet scan.
    """
    recent = recent_filter(opps, as_of, days)
    dims = {
        "users": users.select("Id", "Name"),
        "record_types": record_types.select("Id", "Name", "DeveloperName"),
        "accounts": accounts.select("Id", "Name"),
        "contacts": contacts.select("Id", "Name"),
    }
    joined = role_lookups(recent, dims, OPPORTUNITY_LOOKUPS, spread_by=["Id"])
    return project_layout(joined, OPPORTUNITY_REPORT), recent


def _opportunities_of(spark: SparkSession, folder: str, as_of: str | None) -> tuple[DataFrame, DataFrame]:
    as_of = common.run_date(spark, as_of)
    return report_opportunities(
        recent_snapshot(spark, folder, as_of),
        common.lookup_table(spark, folder, common.USERS),
        common.lookup_table(spark, folder, common.RECORD_TYPES),
        common.lookup_table(spark, folder, common.ACCOUNTS),
        common.id_lookup(spark, folder, common.CONTACTS, ["Name"]),
        as_of,
    )


def report_opportunities_job(
    spark: SparkSession, folder: str, as_of: str | None = None, target: warehouse.WarehouseTable | None = None
) -> DataFrame:
    report, recent = _opportunities_of(spark, folder, as_of)
    target = target or _workspace_table(spark, "salesforce_opportunities")
    warehouse.write_if_nonempty(report, target, probe=recent)
    return _read_or_empty(spark, target, report)


def guarded_warehouse_append_job(
    spark: SparkSession, folder: str, as_of: str | None = None, loads: int = 2, target: warehouse.WarehouseTable | None = None
) -> DataFrame:
    """Append the opportunity report ``loads`` times when it has rows (reruns add rows)."""
    report, recent = _opportunities_of(spark, folder, as_of)
    target = target or _workspace_table(spark, "opportunities_append")
    for _ in range(loads):
        warehouse.write_if_nonempty(report, target, probe=recent)
    return _read_or_empty(spark, target, report)


# --- provider contacts ------------------------------------------------------------------

CONTACT_TAIL = [
    ("opportunity", "opportunity__Name"),
    ("provider_full_name", None),
    ("billable_account", "acct__account_name"),
    ("contact_created_date", None),
    ("primary_implementation_manager", "implementation__Name"),
    ("cam_name", "account_manager__Name"),
    ("cam_email", "account_manager__Email"),
    ("partner_performance_manager", "partner_manager__Name"),
    ("op_ex_assignment", "operations__Name"),
    ("specialty_consolidated", None),
    ("product_type", None),
    ("sfdc_ehr_apps", None),
    ("cis_yn", None),
    ("enterprise_account_manager", "sales__Name"),
]


def report_contacts(
    contacts_raw: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    record_types: DataFrame,
    opportunities: DataFrame,
    record_type: str,
) -> tuple[DataFrame, DataFrame]:
    """The 180-column provider contact report; returns ``(report, providers)``.

    The record-type filter is pushed to the scan; the account lookup is resolved first
    (accounts with their same-Id record-type lookup), then the same-Id opportunity lookup
    and the five user roles.
    """
    from crmlake.functions.parse import cast_date_sql
    from crmlake.functions.rules import (
        canonical_label_sql,
        consolidate_category_sql,
        display_name_sql,
        in_service_flag_sql,
    )
    from crmlake.plans import vocabulary as V

    providers = contact_jobs.record_type_filter(contacts_raw, record_type)
    with_acct = contact_jobs.attach_accounts(providers, accounts, record_types, spread_by=["Id"])
    with_opp = lookup_join(with_acct, opportunities.select("Id", "Name"), "Id", "opportunity", ("Name",))
    roles = [(role, fk, "users", attrs) for role, fk, attrs in CONTACT_USER_LOOKUPS]
    joined = role_lookups(with_opp, {"users": users.select("Id", "Name", "Email")}, roles, spread_by=["Id"])
    derived = {
        "provider_full_name": display_name_sql(ident("FirstName"), ident("LastName")),
        "contact_created_date": cast_date_sql(ident("CreatedDate")),
        "specialty_consolidated": consolidate_category_sql(ident("Specialty_Drop_Down__c"), V.SPECIALTY_ARMS, V.SPECIALTY_DEFAULT),
        "product_type": f"coalesce({ident('Product__c')}, {text_literal(V.DEFAULT_PRODUCT)})",
        "sfdc_ehr_apps": canonical_label_sql(ident("Name"), V.EHR_ALIASES, V.EHR_PREFIX),
        "cis_yn": in_service_flag_sql(
            ident("Contact_Status__c"),
            ident("Charged_on_hold_fee__c"),
            ident("On_Hold_End_Date__c"),
            V.ACTIVE_STATUSES,
            V.ON_HOLD_STATUSES,
            V.FEE_CHARGED,
            V.FEE_EXCLUDED,
        ),
    }
    exprs = [f"{ident(src)} AS {ident(dst)}" for src, dst in CONTACT_REPORT_FIELDS]
    exprs += [f"{ident(attr_name('acct', c))} AS {ident(c)}" for c in contact_jobs.ACCOUNT_REPORT_COLUMNS]
    for out, src in CONTACT_TAIL:
        exprs.append(f"{derived[out] if src is None else ident(src)} AS {ident(out)}")
    return joined.selectExpr(*exprs), providers


def _contacts_of(spark: SparkSession, folder: str, record_type: str | None) -> tuple[DataFrame, DataFrame]:
    record_types = common.lookup_table(spark, folder, common.RECORD_TYPES)
    return report_contacts(
        read_export(spark, folder, common.CONTACTS),
        common.lookup_table(spark, folder, common.ACCOUNTS),
        common.lookup_table(spark, folder, common.USERS),
        record_types,
        common.id_lookup(spark, folder, common.OPPORTUNITIES, ["Name"]),
        record_type or contact_jobs.provider_record_type_id(record_types),
    )


def report_contacts_job(
    spark: SparkSession, folder: str, record_type: str | None = None, target: warehouse.WarehouseTable | None = None
) -> DataFrame:
    report, providers = _contacts_of(spark, folder, record_type)
    target = target or _workspace_table(spark, "system_contacts")
    warehouse.write_if_nonempty(report, target, probe=providers)
    return _read_or_empty(spark, target, report)


# --- all reports from one lake ----------------------------------------------------------


def table_profile(rows: DataFrame, name: str) -> DataFrame:
    """Per column of a report: its rows, filled cells, and different values among these.

    Equal numbers count as one value, and so does NaN. A report without rows has zeros. Values
    are counted as rows of a column's place and a value, which each task reduces before the shuffle.
    """
    def text(field) -> str:
        cell = ident(field.name)
        # Zero has two signs.
        return f"if({cell} = 0, '0', CAST({cell} AS STRING))" if isinstance(field.dataType, NumericType) else f"CAST({cell} AS STRING)"

    filled = ", ".join(f"struct({i} AS at, {text_literal(c)} AS field, row_count, n{i} AS filled)" for i, c in enumerate(rows.columns))
    counts = rows.selectExpr("count(*) AS row_count", *[f"count({ident(c)}) AS n{i}" for i, c in enumerate(rows.columns)])
    cells = ", ".join(f"struct({i} AS at, {text(f)} AS value)" for i, f in enumerate(rows.schema))
    values = rows.selectExpr(f"inline(array({cells}))").where("value is not null").distinct()
    values = values.groupBy("at").agg(F.count("*").alias("distinct_values"))
    profile = counts.selectExpr(f"inline(array({filled}))").join(values, "at", "left")
    return profile.select(F.lit(name).alias("report"), "field", "row_count", "filled", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))


def reports_from_lake(
    spark: SparkSession, lake: str, as_of: str | None = None, targets: dict[str, warehouse.WarehouseTable] | None = None
) -> DataFrame:
    """Build all three reports from the snapshots of ``lake``, and describe the tables per column.

    ``targets`` maps the names of the reports to their tables. Each load replaces the rows of the
    one before, so running the job again changes nothing.
    """
    roster = restore_nulls(lake_scan(spark, f"{lake}/access_roster"), NULL_TOKEN)
    reports = {
        "report_access_roster": grids.report_access_roster(roster),
        "report_contacts": _contacts_of(spark, lake, None)[0],
        "report_opportunities": _opportunities_of(spark, lake, as_of)[0],
    }
    profiles = []
    for name, report in reports.items():
        target = (targets or {}).get(name) or _workspace_table(spark, name)
        warehouse.truncate_load(report, target)
        profiles.append(table_profile(warehouse.read_table(spark, target), name))
    return reduce(DataFrame.union, profiles)
