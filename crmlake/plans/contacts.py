"""Contact jobs: derived-column rules, record-type selection, lookups and rollups.

Rules are computed over one row per contact (identical repeated export rows once). The
projection to the few fields a rule reads happens before the de-duplicating shuffle, so
only those fields travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlake.functions.parse import cast_date, ident, strict_date, trim_ws, trim_ws_sql
from crmlake.functions.rules import (
    canonical_label,
    consolidate_category,
    default_if_null,
    display_name,
    in_service_flag,
    text_literal,
)
from crmlake.operators.cleaning import restore_nulls
from crmlake.operators.graph import connected_components
from crmlake.operators.joins import attr_name, lookup_join, role_lookups
from crmlake.plans import common, sqltext as S
from crmlake.plans.layouts import ACCOUNT_COLUMNS, CONTACT_FIELDS, CONTACT_USER_LOOKUPS
from crmlake.plans.vocabulary import (
    ACTIVE_STATUSES,
    DEFAULT_PRODUCT,
    EHR_ALIASES,
    EHR_PREFIX,
    FEE_CHARGED,
    FEE_EXCLUDED,
    NULL_TOKEN,
    ON_HOLD_STATUSES,
    PROVIDER_RECORD_TYPE,
    SPECIALTY_ARMS,
    SPECIALTY_DEFAULT,
)
from crmlake.session import scratch_path
from crmlake.sources.lake import lake_overwrite, lake_scan, read_export

CONTACT_LAKE_SQL = S.lake_select("crm_contacts", CONTACT_FIELDS)
CONTACT_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({CONTACT_LAKE_SQL})"


# --- rules ------------------------------------------------------------------------------


def provider_full_name():
    return display_name("FirstName", "LastName")


def specialty_consolidated():
    return consolidate_category("Specialty_Drop_Down__c", SPECIALTY_ARMS, SPECIALTY_DEFAULT)


def product_type(default_product: str = DEFAULT_PRODUCT):
    return default_if_null("Product__c", default_product)


def sfdc_ehr_apps(aliases: dict[str, str] | None = None):
    return canonical_label("Name", EHR_ALIASES if aliases is None else aliases, EHR_PREFIX)


def cis_yn(excluded: str = FEE_EXCLUDED):
    return in_service_flag(
        "Contact_Status__c",
        "Charged_on_hold_fee__c",
        "On_Hold_End_Date__c",
        ACTIVE_STATUSES,
        ON_HOLD_STATUSES,
        FEE_CHARGED,
        excluded,
    )


def _per_contact(contacts: DataFrame, fields: list[str]) -> DataFrame:
    """One row per contact, projected to ``fields`` (plus ``Id``) before de-duplicating."""
    return contacts.select(*dict.fromkeys(["Id", *fields])).dropDuplicates()


def provider_display_names(contacts: DataFrame) -> DataFrame:
    rows = _per_contact(contacts, ["FirstName", "LastName"])
    return rows.select(F.col("Id").alias("contact_id"), provider_full_name().alias("provider_full_name"))


def specialty_consolidation(contacts: DataFrame) -> DataFrame:
    rows = _per_contact(contacts, ["Specialty_Drop_Down__c"])
    return rows.select(F.col("Id").alias("contact_id"), specialty_consolidated().alias("specialty_consolidated"))


def product_type_default(contacts: DataFrame, default_product: str = DEFAULT_PRODUCT) -> DataFrame:
    rows = _per_contact(contacts, ["Product__c"])
    return rows.select(F.col("Id").alias("contact_id"), product_type(default_product).alias("product_type"))


def ehr_app_labels(contacts: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    rows = _per_contact(contacts, ["Name"])
    return rows.select(F.col("Id").alias("contact_id"), sfdc_ehr_apps(aliases).alias("sfdc_ehr_apps"))


def in_service_flags(contacts: DataFrame, excluded: str = FEE_EXCLUDED) -> DataFrame:
    rows = _per_contact(contacts, ["Contact_Status__c", "Charged_on_hold_fee__c", "On_Hold_End_Date__c"])
    return rows.select(F.col("Id").alias("contact_id"), cis_yn(excluded).alias("cis_yn"))


def contact_created_dates(contacts: DataFrame) -> DataFrame:
    rows = _per_contact(contacts, ["CreatedDate"])
    return rows.select(F.col("Id").alias("contact_id"), cast_date("CreatedDate").alias("contact_created_date"))


RULE_INPUTS = [
    "RecordTypeId",
    "FirstName",
    "LastName",
    "Specialty_Drop_Down__c",
    "Product__c",
    "Name",
    "Contact_Status__c",
    "Charged_on_hold_fee__c",
    "On_Hold_End_Date__c",
]


def contact_rules_all_types(contacts: DataFrame) -> DataFrame:
    """All five derived-column rules for every contact of every record type."""
    rows = _per_contact(contacts, RULE_INPUTS)
    return rows.select(
        F.col("Id").alias("contact_id"),
        F.col("RecordTypeId").alias("record_type_id"),
        provider_full_name().alias("provider_full_name"),
        specialty_consolidated().alias("specialty_consolidated"),
        product_type().alias("product_type"),
        sfdc_ehr_apps().alias("sfdc_ehr_apps"),
        cis_yn().alias("cis_yn"),
    )


def provider_display_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return provider_display_names(common.contacts(spark, folder))


def specialty_consolidation_job(spark: SparkSession, folder: str) -> DataFrame:
    return specialty_consolidation(common.contacts(spark, folder))


def product_type_default_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_type_default(common.contacts(spark, folder))


def ehr_app_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return ehr_app_labels(common.contacts(spark, folder))


def in_service_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return in_service_flags(common.contacts(spark, folder))


def contact_created_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_created_dates(common.contacts(spark, folder))


def contact_rules_all_types_job(spark: SparkSession, folder: str, lake_path: str | None = None) -> DataFrame:
    """Writes the contact rules lake table and returns it as read back."""
    path = lake_path or scratch_path(spark, "contact_rules")
    lake_overwrite(contact_rules_all_types(common.contacts(spark, folder)), path)
    return lake_scan(spark, path)


def _sql_rules(prefix: str = "") -> dict[str, str]:
    from crmlake.functions.rules import (
        canonical_label_sql,
        consolidate_category_sql,
        display_name_sql,
        in_service_flag_sql,
    )

    p = prefix
    return {
        "provider_full_name": display_name_sql(f"{p}FirstName", f"{p}LastName"),
        "specialty_consolidated": consolidate_category_sql(f"{p}Specialty_Drop_Down__c", SPECIALTY_ARMS, SPECIALTY_DEFAULT),
        "product_type": f"coalesce({p}Product__c, {text_literal(DEFAULT_PRODUCT)})",
        "sfdc_ehr_apps": canonical_label_sql(f"{p}Name", EHR_ALIASES, EHR_PREFIX),
        "cis_yn": in_service_flag_sql(
            f"{p}Contact_Status__c",
            f"{p}Charged_on_hold_fee__c",
            f"{p}On_Hold_End_Date__c",
            ACTIVE_STATUSES,
            ON_HOLD_STATUSES,
            FEE_CHARGED,
            FEE_EXCLUDED,
        ),
    }


def _duck_rule(expr: str) -> str:
    """The Spark rule SQL in DuckDB's dialect (the rules use only portable syntax)."""
    return expr.replace("btrim(", "trim(").replace("AS INT)", "AS INTEGER)").replace("\\'", "''")


_RULES = {k: _duck_rule(v) for k, v in _sql_rules().items()}
PROVIDER_DISPLAY_NAMES_SQL = f"SELECT DISTINCT Id AS contact_id, {_RULES['provider_full_name']} AS provider_full_name FROM ({CONTACT_LAKE_SQL}) c"
SPECIALTY_CONSOLIDATION_SQL = f"SELECT DISTINCT Id AS contact_id, {_RULES['specialty_consolidated']} AS specialty_consolidated FROM ({CONTACT_LAKE_SQL}) c"
PRODUCT_TYPE_DEFAULT_SQL = f"SELECT DISTINCT Id AS contact_id, {_RULES['product_type']} AS product_type FROM ({CONTACT_LAKE_SQL}) c"
EHR_APP_LABELS_SQL = f"SELECT DISTINCT Id AS contact_id, {_RULES['sfdc_ehr_apps']} AS sfdc_ehr_apps FROM ({CONTACT_LAKE_SQL}) c"
IN_SERVICE_FLAGS_SQL = f"SELECT DISTINCT Id AS contact_id, {_RULES['cis_yn']} AS cis_yn FROM ({CONTACT_LAKE_SQL}) c"
CONTACT_RULES_ALL_TYPES_SQL = f"""
SELECT DISTINCT Id AS contact_id, RecordTypeId AS record_type_id,
       {_RULES['provider_full_name']} AS provider_full_name, {_RULES['specialty_consolidated']} AS specialty_consolidated,
       {_RULES['product_type']} AS product_type, {_RULES['sfdc_ehr_apps']} AS sfdc_ehr_apps, {_RULES['cis_yn']} AS cis_yn
FROM ({CONTACT_LAKE_SQL}) c
"""


# --- record type selection and lookups ----------------------------------------------------


def provider_record_type_id(record_types: DataFrame, developer_name: str = PROVIDER_RECORD_TYPE) -> str:
    """Id of the record type with the given developer name (a one-row lookup)."""
    row = record_types.where(F.col("DeveloperName") == developer_name).select("Id").orderBy("Id").first()
    if row is None:
        raise ValueError(f"no record type with developer name {developer_name!r}")
    return row[0]


def record_type_filter(contacts_raw: DataFrame, record_type: str) -> DataFrame:
    """Contacts of one record type, as the lake reads back.

    The equality runs on the raw export before the marker is restored, so it reaches the
    Parquet scan as a pushed filter; that is exact because the record type Id is never the
    marker, and a row with a record type is never blank.
    """
    return restore_nulls(contacts_raw.where(F.col("RecordTypeId") == F.lit(record_type)), NULL_TOKEN)


def record_type_contacts(contacts_raw: DataFrame, record_type: str) -> DataFrame:
    kept = record_type_filter(contacts_raw.select("Id", "Name", "AccountId", "RecordTypeId"), record_type)
    return kept.select(F.col("Id").alias("contact_id"), F.col("Name").alias("name"), F.col("AccountId").alias("account_id")).dropDuplicates()


def record_type_contacts_job(spark: SparkSession, folder: str, record_type: str | None = None) -> DataFrame:
    rt = record_type or provider_record_type_id(common.lookup_table(spark, folder, common.RECORD_TYPES))
    return record_type_contacts(read_export(spark, folder, common.CONTACTS), rt)


RECORD_TYPE_CONTACTS_SQL = f"""
SELECT DISTINCT Id AS contact_id, Name AS name, AccountId AS account_id FROM ({CONTACT_LAKE_SQL}) c
WHERE RecordTypeId = (SELECT min(Id) FROM crm_record_types WHERE DeveloperName = '{PROVIDER_RECORD_TYPE}')
"""


def contact_user_roles(contacts: DataFrame, users: DataFrame) -> DataFrame:
    """The five user roles of every contact."""
    fks = [fk for _, fk, _ in CONTACT_USER_LOOKUPS]
    rows = _per_contact(contacts, fks)
    roles = [(role, fk, "users", attrs) for role, fk, attrs in CONTACT_USER_LOOKUPS]
    out = role_lookups(rows, {"users": users}, roles, spread_by=["Id"])
    return out.select(
        F.col("Id").alias("contact_id"),
        F.col(attr_name("implementation", "Name")).alias("primary_implementation_manager"),
        F.col(attr_name("account_manager", "Name")).alias("cam_name"),
        F.col(attr_name("account_manager", "Email")).alias("cam_email"),
        F.col(attr_name("partner_manager", "Name")).alias("partner_performance_manager"),
        F.col(attr_name("operations", "Name")).alias("op_ex_assignment"),
        F.col(attr_name("sales", "Name")).alias("enterprise_account_manager"),
    )


def contact_user_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_user_roles(common.contacts(spark, folder), common.lookup_table(spark, folder, common.USERS))


_USERS_SQL = "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name, NULLIF(Email, 'None') AS Email FROM crm_users"
CONTACT_USER_ROLES_SQL = f"""
SELECT c.Id AS contact_id, u1.Name AS primary_implementation_manager, u2.Name AS cam_name, u2.Email AS cam_email,
       u3.Name AS partner_performance_manager, u4.Name AS op_ex_assignment, u5.Name AS enterprise_account_manager
FROM ({CONTACT_DISTINCT_SQL}) c
LEFT JOIN ({_USERS_SQL}) u1 ON c.Primary_Implementation_Consultant_Lookup__c = u1.Id
LEFT JOIN ({_USERS_SQL}) u2 ON c.Clinical_Account_Manager_Look_Up__c = u2.Id
LEFT JOIN ({_USERS_SQL}) u3 ON c.Partner_Performance_Manager_Lookup__c = u3.Id
LEFT JOIN ({_USERS_SQL}) u4 ON c.OpEx_Assignment_Look_Up__c = u4.Id
LEFT JOIN ({_USERS_SQL}) u5 ON c.Sales_Rep__c = u5.Id
"""


def account_segments(accounts: DataFrame, record_types: DataFrame) -> DataFrame:
    """Accounts with their report columns and ``account_segmentation``: the Name of the
    record type whose Id equals the account's own Id (the report's same-Id lookup)."""
    seg = lookup_join(accounts, record_types, "Id", "segment", ("Name",))
    return seg.select(*[F.col(src).alias(dst) for src, dst in ACCOUNT_COLUMNS], F.col(attr_name("segment", "Name")).alias("account_segmentation"))


ACCOUNT_REPORT_COLUMNS = [dst for _, dst in ACCOUNT_COLUMNS] + ["account_segmentation"]


def attach_accounts(contacts: DataFrame, accounts: DataFrame, record_types: DataFrame, spread_by=None) -> DataFrame:
    """Contacts with the 14 account columns looked up through AccountId (snowflake lookup)."""
    seg = account_segments(accounts, record_types)
    return lookup_join(contacts, seg, "AccountId", "acct", ACCOUNT_REPORT_COLUMNS, key="account_id", spread_by=spread_by)


def contact_account_snowflake(contacts: DataFrame, accounts: DataFrame, record_types: DataFrame) -> DataFrame:
    rows = _per_contact(contacts, ["AccountId"])
    out = attach_accounts(rows, accounts, record_types, spread_by=["Id"])
    return out.select(
        F.col("Id").alias("contact_id"),
        *[F.col(attr_name("acct", c)).alias(c) for c in ACCOUNT_REPORT_COLUMNS],
        F.col(attr_name("acct", "account_name")).alias("billable_account"),
    )


def contact_account_snowflake_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_account_snowflake(
        common.contacts(spark, folder),
        common.lookup_table(spark, folder, common.ACCOUNTS),
        common.lookup_table(spark, folder, common.RECORD_TYPES),
    )


_ACC_SQL = "SELECT " + ", ".join(f"NULLIF({S.q(c)}, 'None') AS {S.q(c)}" for c, _ in ACCOUNT_COLUMNS) + " FROM crm_accounts"
_RT_SQL = "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name FROM crm_record_types"
ACCOUNT_SEGMENTS_SQL = (
    "SELECT " + ", ".join(f"a.{S.q(src)} AS {dst}" for src, dst in ACCOUNT_COLUMNS)
    + f", r.Name AS account_segmentation FROM ({_ACC_SQL}) a LEFT JOIN ({_RT_SQL}) r ON a.Id = r.Id"
)
CONTACT_ACCOUNT_SNOWFLAKE_SQL = f"""
SELECT c.Id AS contact_id, {", ".join("s." + c for c in ACCOUNT_REPORT_COLUMNS)}, s.account_name AS billable_account
FROM ({CONTACT_DISTINCT_SQL}) c LEFT JOIN ({ACCOUNT_SEGMENTS_SQL}) s ON c.AccountId = s.account_id
"""


# --- rollups ----------------------------------------------------------------------------


def _status_key(c: str):
    t = trim_ws(c)
    return F.when(t != "", F.lower(t))


def specialty_mix_by_status(contacts: DataFrame) -> DataFrame:
    """Contacts and in-service contacts per consolidated specialty and normalised status."""
    rows = _per_contact(contacts, RULE_INPUTS)
    typed = rows.select(specialty_consolidated().alias("specialty_consolidated"), _status_key("Contact_Status__c").alias("status"), cis_yn().alias("cis_yn"))
    return typed.groupBy("specialty_consolidated", "status").agg(
        F.count(F.lit(1)).alias("contacts"), F.sum("cis_yn").cast("bigint").alias("in_service")
    )


def specialty_mix_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return specialty_mix_by_status(common.contacts(spark, folder))


_STATUS = f"CASE WHEN {S.trim_ws('Contact_Status__c')} <> '' THEN lower({S.trim_ws('Contact_Status__c')}) END"
SPECIALTY_MIX_BY_STATUS_SQL = f"""
SELECT {_RULES['specialty_consolidated']} AS specialty_consolidated, {_STATUS} AS status,
       COUNT(*) AS contacts, SUM({_RULES['cis_yn']}) AS in_service
FROM ({CONTACT_DISTINCT_SQL}) c GROUP BY 1, 2
"""


def churn_by_month_reason(contacts: DataFrame) -> DataFrame:
    """Churned contacts and distinct accounts per churn month and reason."""
    churned = contacts.select(strict_date("Churn_Date__c").alias("d"), "Churn_Reason__c", "AccountId").where(F.col("d").isNotNull())
    return churned.groupBy(F.trunc("d", "month").alias("churn_month"), F.col("Churn_Reason__c").alias("churn_reason")).agg(
        F.count(F.lit(1)).alias("contacts"), F.countDistinct("AccountId").alias("accounts")
    )


def churn_by_month_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_by_month_reason(common.contacts(spark, folder))


CHURN_BY_MONTH_REASON_SQL = f"""
SELECT date_trunc('month', {S.strict_date('Churn_Date__c')})::DATE AS churn_month, Churn_Reason__c AS churn_reason,
       COUNT(*) AS contacts, COUNT(DISTINCT AccountId) AS accounts
FROM ({CONTACT_LAKE_SQL}) c WHERE {S.strict_date('Churn_Date__c')} IS NOT NULL GROUP BY 1, 2
"""


def provider_rows(contacts_raw: DataFrame, accounts: DataFrame, record_types: DataFrame, opportunities: DataFrame, record_type: str) -> DataFrame:
    """Provider contacts with the report's account lookup and same-Id opportunity lookup,
    narrowed to what per-account rollups need (the user lookups never change the row
    count because user Ids are unique)."""
    providers = record_type_filter(contacts_raw, record_type).select(
        "Id", "AccountId", "Churn_Date__c", *[c for c in RULE_INPUTS if c not in ("RecordTypeId",)]
    )
    with_acct = attach_accounts(providers, accounts, record_types, spread_by=["Id"])
    opp_ids = opportunities.select(F.col("Id").alias("opp_id"))
    return with_acct.join(opp_ids, with_acct["Id"] == opp_ids["opp_id"], "left").drop("opp_id")


def account_in_service_providers(rows: DataFrame) -> DataFrame:
    """Providers, in-service and churned providers and specialties per account.

    Partial aggregation per account happens map-side, so the hot enterprise account is
    reduced to one row per task before the shuffle.
    """
    typed = rows.select(
        F.col(attr_name("acct", "account_id")).alias("account_id"),
        F.col(attr_name("acct", "account_name")).alias("account_name"),
        cis_yn().alias("cis_yn"),
        F.col("Churn_Date__c").alias("churn_date"),
        specialty_consolidated().alias("spec"),
    )
    return typed.groupBy("account_id").agg(
        F.first("account_name", ignorenulls=True).alias("account_name"),
        F.count(F.lit(1)).alias("providers"),
        F.sum("cis_yn").cast("bigint").alias("in_service"),
        F.count("churn_date").alias("churned"),
        F.countDistinct(F.when(F.col("spec") != "Unknown", F.col("spec"))).alias("specialties"),
    )


def account_in_service_providers_job(spark: SparkSession, folder: str, record_type: str | None = None) -> DataFrame:
    record_types = common.lookup_table(spark, folder, common.RECORD_TYPES)
    rt = record_type or provider_record_type_id(record_types)
    rows = provider_rows(
        read_export(spark, folder, common.CONTACTS),
        common.lookup_table(spark, folder, common.ACCOUNTS),
        record_types,
        common.id_lookup(spark, folder, common.OPPORTUNITIES, []),
        rt,
    )
    return account_in_service_providers(rows)


# --- duplicates ---------------------------------------------------------------------------


def contact_keys(contacts: DataFrame) -> DataFrame:
    """(Id, email_key, phone_key) per contact; empty text counts as missing.

    email_key is the address trimmed and lower-cased; phone_key the digits of the mobile
    number, kept when there are at least 7.
    """
    email = F.lower(F.expr(trim_ws_sql(ident("Email"))))
    digits = F.regexp_replace(F.col("MobilePhone"), "[^0-9]", "")
    return contacts.select(
        "Id",
        F.when(F.col("Email") != "", email).alias("email_key"),
        F.when((F.col("MobilePhone") != "") & (F.length(digits) >= 7), digits).alias("phone_key"),
    )


def _key_edges(contacts: DataFrame) -> DataFrame:
    """Distinct (kind, key, Id) incidences: which contacts carry which key."""
    keys = contact_keys(contacts).where(F.col("Id").isNotNull())
    both = F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email_key").alias("key")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone_key").alias("key")),
    )
    return keys.select(F.inline(both), "Id").where(F.col("key").isNotNull()).dropDuplicates()


def contact_duplicate_pairs(contacts: DataFrame) -> DataFrame:
    """Pairs of distinct contacts sharing a normalised e-mail or mobile number.

    The output is by definition every pair within a shared key, so it is quadratic in the
    size of a key group; clustering (``contact_duplicate_clusters``) avoids pairs entirely.
    """
    edges = _key_edges(contacts)
    a = edges.select("kind", "key", F.col("Id").alias("contact_a"))
    b = edges.select("kind", "key", F.col("Id").alias("contact_b"))
    pairs = a.join(b, ["kind", "key"]).where(F.col("contact_a") < F.col("contact_b"))
    return pairs.groupBy("contact_a", "contact_b").agg(
        F.max(F.col("kind") == "email").alias("by_email"), F.max(F.col("kind") == "phone").alias("by_phone")
    )


def contact_duplicate_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_duplicate_pairs(common.contacts(spark, folder))


_EMAIL_KEY = f"CASE WHEN Email <> '' THEN lower({S.trim_ws('Email')}) END"
_PHONE_DIGITS = "regexp_replace(MobilePhone, '[^0-9]', '', 'g')"
_PHONE_KEY = f"CASE WHEN MobilePhone <> '' AND length({_PHONE_DIGITS}) >= 7 THEN {_PHONE_DIGITS} END"
CONTACT_EDGES_SQL = f"""
SELECT DISTINCT 'email' AS kind, {_EMAIL_KEY} AS key, Id FROM ({CONTACT_LAKE_SQL}) c WHERE Id IS NOT NULL AND {_EMAIL_KEY} IS NOT NULL
UNION
SELECT DISTINCT 'phone' AS kind, {_PHONE_KEY} AS key, Id FROM ({CONTACT_LAKE_SQL}) c WHERE Id IS NOT NULL AND {_PHONE_KEY} IS NOT NULL
"""
CONTACT_DUPLICATE_PAIRS_SQL = f"""
WITH e AS ({CONTACT_EDGES_SQL})
SELECT a.Id AS contact_a, b.Id AS contact_b, bool_or(a.kind = 'email') AS by_email, bool_or(a.kind = 'phone') AS by_phone
FROM e a JOIN e b ON a.kind = b.kind AND a.key = b.key AND a.Id < b.Id
GROUP BY 1, 2
"""


def contact_duplicate_clusters(contacts: DataFrame) -> DataFrame:
    """Connected components of contacts linked through shared e-mail or mobile keys."""
    edges = _key_edges(contacts).select(F.concat_ws("\u0001", "kind", "key").alias("key"), F.col("Id").alias("node"))
    found = connected_components(edges)
    return found.select(F.col("node").alias("contact_id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size"))


def contact_duplicate_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_duplicate_clusters(common.contacts(spark, folder))


def approx_distinct_contacts_per_account(contacts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Contacts and an estimate of distinct people (by e-mail) per account.

    Uses mergeable HLL sketches: exact while an account has few distinct addresses (the
    sketch keeps the coupons themselves) and about 1% relative error (lgK 14) beyond.
    Contacts with an empty account count with those that have none.
    """
    email = F.lower(F.expr(trim_ws_sql(ident("Email"))))
    keyed = contacts.select(F.nullif("AccountId", F.lit("")).alias("account_id"), F.when(F.col("Email") != "", email).alias("email_key"))
    agg = keyed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.hll_sketch_agg("email_key", lg_config_k).alias("sketch"),
        F.count("email_key").alias("with_email"),
    )
    estimate = F.when(F.col("with_email") == 0, F.lit(0)).otherwise(F.hll_sketch_estimate("sketch"))
    return agg.select("account_id", "contacts", estimate.cast("bigint").alias("distinct_emails"))


def approx_distinct_contacts_per_account_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_contacts_per_account(common.contacts(spark, folder))


def approx_top_specialties(contacts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw specialty values.

    Counts are combined map-side per value, and the top ``k`` are taken per partition and
    merged (TakeOrderedAndProject), so neither step gathers the data in one task.
    """
    counts = contacts.where(F.col("Specialty_Drop_Down__c").isNotNull()).groupBy(F.col("Specialty_Drop_Down__c").alias("specialty")).agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.desc("approx_count"), F.asc("specialty")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("approx_count"), F.asc("specialty")))
    return top.select(rank.cast("int").alias("rank"), "specialty", "approx_count")


def approx_top_specialties_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_specialties(common.contacts(spark, folder))


_PROVIDER_ID_SQL = f"(SELECT min(Id) FROM crm_record_types WHERE DeveloperName = '{PROVIDER_RECORD_TYPE}')"
_OPP_IDS_SQL = "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name FROM crm_opportunities WHERE Id IS NOT NULL"
_PROVIDER_ROWS_SQL = f"""
SELECT c.*, s.account_id AS acct_id, s.account_name AS acct_name
FROM (SELECT * FROM ({CONTACT_LAKE_SQL}) x WHERE RecordTypeId = {_PROVIDER_ID_SQL}) c
LEFT JOIN ({ACCOUNT_SEGMENTS_SQL}) s ON c.AccountId = s.account_id
LEFT JOIN ({_OPP_IDS_SQL}) o ON c.Id = o.Id
"""
ACCOUNT_IN_SERVICE_PROVIDERS_SQL = f"""
SELECT acct_id AS account_id, max(acct_name) AS account_name, COUNT(*) AS providers,
       SUM({_RULES['cis_yn']}) AS in_service, COUNT(Churn_Date__c) AS churned,
       COUNT(DISTINCT CASE WHEN {_RULES['specialty_consolidated']} <> 'Unknown' THEN {_RULES['specialty_consolidated']} END) AS specialties
FROM ({_PROVIDER_ROWS_SQL}) c GROUP BY acct_id
"""


def _report_contacts_sql() -> str:
    from crmlake.plans.layouts import CONTACT_REPORT_FIELDS

    users = "SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name, NULLIF(Email, 'None') AS Email FROM crm_users"
    rules = {k: _duck_rule(v) for k, v in _sql_rules("c.").items()}
    cols = [f"c.{S.q(src)} AS {dst}" for src, dst in CONTACT_REPORT_FIELDS]
    cols += [f"s.{c}" for c in ACCOUNT_REPORT_COLUMNS]
    cols += [
        "o.Name AS opportunity",
        f"{rules['provider_full_name']} AS provider_full_name",
        "s.account_name AS billable_account",
        f"{_created_date_sql('c.CreatedDate')} AS contact_created_date",
        "u1.Name AS primary_implementation_manager",
        "u2.Name AS cam_name",
        "u2.Email AS cam_email",
        "u3.Name AS partner_performance_manager",
        "u4.Name AS op_ex_assignment",
        f"{rules['specialty_consolidated']} AS specialty_consolidated",
        f"{rules['product_type']} AS product_type",
        f"{rules['sfdc_ehr_apps']} AS sfdc_ehr_apps",
        f"{rules['cis_yn']} AS cis_yn",
        "u5.Name AS enterprise_account_manager",
    ]
    return (
        "SELECT " + ", ".join(cols)
        + f" FROM (SELECT * FROM ({CONTACT_LAKE_SQL}) x WHERE RecordTypeId = {_PROVIDER_ID_SQL}) c"
        + f" LEFT JOIN ({ACCOUNT_SEGMENTS_SQL}) s ON c.AccountId = s.account_id"
        + f" LEFT JOIN ({_OPP_IDS_SQL}) o ON c.Id = o.Id"
        + f" LEFT JOIN ({users}) u1 ON c.Primary_Implementation_Consultant_Lookup__c = u1.Id"
        + f" LEFT JOIN ({users}) u2 ON c.Clinical_Account_Manager_Look_Up__c = u2.Id"
        + f" LEFT JOIN ({users}) u3 ON c.Partner_Performance_Manager_Lookup__c = u3.Id"
        + f" LEFT JOIN ({users}) u4 ON c.OpEx_Assignment_Look_Up__c = u4.Id"
        + f" LEFT JOIN ({users}) u5 ON c.Sales_Rep__c = u5.Id"
    )



def _created_date_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pattern = "'^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([T ].*)?$'"

    def part(i: int) -> str:
        return f"lpad(coalesce(nullif(regexp_extract({t}, {pattern}, {i}), ''), '1'), 2, '0')"

    return (
        f"CASE WHEN regexp_matches({t}, {pattern}, 's') AND substr({t}, 1, 4) <> '0000' THEN TRY_CAST("
        f"regexp_extract({t}, {pattern}, 1) || '-' || {part(3)} || '-' || {part(5)} AS DATE) END"
    )


CONTACT_CREATED_DATES_SQL = f"""
SELECT DISTINCT Id AS contact_id, {_created_date_sql('CreatedDate')} AS contact_created_date
FROM ({CONTACT_LAKE_SQL}) c
"""

# The provider contact report in report order.
REPORT_CONTACTS_SQL = _report_contacts_sql()

# Components by reachability over the pair graph (a recursive walk with set semantics).
CONTACT_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS ({CONTACT_DUPLICATE_PAIRS_SQL}),
e AS (SELECT contact_a AS a, contact_b AS b FROM p UNION SELECT contact_b, contact_a FROM p),
walk(node, reach) AS (
    SELECT a, a FROM e
    UNION
    SELECT walk.node, e.b FROM walk JOIN e ON walk.reach = e.a
)
SELECT node AS contact_id, min(reach) AS cluster_id, COUNT(DISTINCT reach) AS cluster_size FROM walk GROUP BY node
"""

APPROX_TOP_SPECIALTIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, specialty) AS INTEGER) AS rank, specialty, n AS approx_count
FROM (SELECT Specialty_Drop_Down__c AS specialty, COUNT(*) AS n FROM ({CONTACT_LAKE_SQL}) c
      WHERE Specialty_Drop_Down__c IS NOT NULL GROUP BY 1)
ORDER BY n DESC, specialty LIMIT 10
"""
