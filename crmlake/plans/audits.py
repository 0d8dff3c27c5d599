"""Data-quality audits of the raw exports and the landed lake.

Profiles over many columns are computed in one pass: each row is turned into one
``(column_name, value)`` row per cell and aggregated by column name, combined map-side, so
a task ships one partial row per column however many rows it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parse import ident
from crmlake.functions.rules import text_literal
from crmlake.operators.cleaning import any_filled_sql, normalize_missing
from crmlake.operators.grid import cell_columns
from crmlake.plans import common, ingest
from crmlake.plans.layouts import CONTACT_FIELDS, OPPORTUNITY_FIELDS
from crmlake.session import scratch_path
from crmlake.sources.lake import lake_overwrite, read_export

# The white-space characters: ASCII controls tab to carriage return, the four separator
# controls, blank, next-line, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_BLANK_TEXT = f"^{WHITE_SPACE_CLASS}+$"


def _cells(df: DataFrame) -> DataFrame:
    """One row per cell: ``(column_name, value)``; built with ``inline`` of an array, so the
    scan stays one pass and the per-column aggregation is combined map-side (one partial
    row per column per task)."""
    entries = ", ".join(f"named_struct('column_name', {text_literal(c)}, 'value', CAST({ident(c)} AS STRING))" for c in df.columns)
    return df.selectExpr(f"inline(array({entries}))")


def null_marker_audit_table(df: DataFrame, table: str) -> DataFrame:
    """How missing values are written in each column of one export."""
    v = F.col("value")
    per_column = _cells(df).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "None").alias("none_text"),
        F.count_if(v == "").alias("empty_text"),
        F.count_if(v.rlike(_BLANK_TEXT)).alias("blank_text"),
        F.count_if(F.lower(v) == "nan").alias("nan_text"),
    )
    return per_column.select(F.lit(table).alias("table_name"), "*")


def null_marker_audit(contacts_raw: DataFrame, opportunities_raw: DataFrame) -> DataFrame:
    return null_marker_audit_table(contacts_raw, common.CONTACTS).unionByName(
        null_marker_audit_table(opportunities_raw, common.OPPORTUNITIES)
    )


def null_marker_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_marker_audit(read_export(spark, folder, common.CONTACTS), read_export(spark, folder, common.OPPORTUNITIES))


def column_fill_profile(contacts_raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Filled cells, longest text and approximate distinct values of each contact column."""
    filled = F.when(F.col("value") != "None", F.col("value"))
    return _cells(contacts_raw).groupBy("column_name").agg(
        F.count(filled).alias("filled"),
        F.max(F.char_length(filled)).cast("int").alias("max_chars"),
        F.approx_count_distinct(filled, rsd).alias("distinct_values"),
    )


def column_fill_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_fill_profile(read_export(spark, folder, common.CONTACTS))


def blank_row_quarantine(sources: dict[str, tuple[DataFrame, list[str]]], quarantine_root: str) -> DataFrame:
    """Write each source's wholly blank rows to ``quarantine_root/<source>`` and count
    rows, blank rows and kept rows per source."""
    counts = []
    for name, (df, data_cols) in sources.items():
        blank = f"NOT ({any_filled_sql(data_cols)})"
        lake_overwrite(df.where(blank), f"{quarantine_root}/{name}")
        counts.append(
            df.selectExpr(
                f"{text_literal(name)} AS table_name", "count(1) AS rows", f"count_if({blank}) AS blank_rows"
            ).selectExpr("table_name", "rows", "blank_rows", "rows - blank_rows AS kept_rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def blank_row_quarantine_job(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    contacts = read_export(spark, folder, common.CONTACTS)
    opps = read_export(spark, folder, common.OPPORTUNITIES)
    roster = read_export(spark, folder, common.ROSTER_GRID)
    sources = {
        common.CONTACTS: (contacts, contacts.columns),
        common.OPPORTUNITIES: (opps, opps.columns),
        common.ROSTER_GRID: (roster, cell_columns(roster)),
    }
    return blank_row_quarantine(sources, quarantine_root or scratch_path(spark, "quarantine-blank-rows"))


BLANK_ROW_QUARANTINE_SQL = (
    "SELECT 'crm_contacts' AS table_name, COUNT(*) AS rows, COUNT_IF(coalesce("
    + ", ".join(f'"{c}"' for c in CONTACT_FIELDS)
    + ") IS NULL) AS blank_rows, COUNT(*) - COUNT_IF(coalesce("
    + ", ".join(f'"{c}"' for c in CONTACT_FIELDS)
    + ") IS NULL) AS kept_rows FROM crm_contacts UNION ALL "
    + "SELECT 'crm_opportunities', COUNT(*), COUNT_IF(coalesce("
    + ", ".join(f'"{c}"' for c in OPPORTUNITY_FIELDS)
    + ") IS NULL), COUNT(*) - COUNT_IF(coalesce("
    + ", ".join(f'"{c}"' for c in OPPORTUNITY_FIELDS)
    + ") IS NULL) FROM crm_opportunities UNION ALL "
    + "SELECT 'roster_grid', COUNT(*), COUNT_IF(coalesce(c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11) IS NULL), "
    + "COUNT(*) - COUNT_IF(coalesce(c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11) IS NULL) FROM roster_grid"
)


# --- references ---------------------------------------------------------------------------

# Reference fields audited: (source table, field, target table).
REFERENCE_FIELDS = [
    (common.OPPORTUNITIES, "AccountId", common.ACCOUNTS),
    (common.OPPORTUNITIES, "RecordTypeId", common.RECORD_TYPES),
    (common.OPPORTUNITIES, "OwnerId", common.USERS),
    (common.OPPORTUNITIES, "CreatedById", common.USERS),
    (common.OPPORTUNITIES, "LastModifiedById", common.USERS),
    (common.OPPORTUNITIES, "Billing_Point_of_Contact__c", common.CONTACTS),
    (common.OPPORTUNITIES, "Contract_Signer__c", common.CONTACTS),
    (common.OPPORTUNITIES, "Customer_Point_of_Contact__c", common.CONTACTS),
    (common.OPPORTUNITIES, "SalesLoft1__Primary_Contact__c", common.CONTACTS),
    (common.CONTACTS, "AccountId", common.ACCOUNTS),
    (common.CONTACTS, "RecordTypeId", common.RECORD_TYPES),
    (common.CONTACTS, "Primary_Implementation_Consultant_Lookup__c", common.USERS),
    (common.CONTACTS, "Clinical_Account_Manager_Look_Up__c", common.USERS),
    (common.CONTACTS, "Partner_Performance_Manager_Lookup__c", common.USERS),
    (common.CONTACTS, "OpEx_Assignment_Look_Up__c", common.USERS),
    (common.CONTACTS, "Sales_Rep__c", common.USERS),
]


def _references(tables: dict[str, DataFrame], fields: list[tuple[str, str, str]]) -> DataFrame:
    """(source_table, field, target, value) for every filled reference cell."""
    parts = []
    for source in dict.fromkeys(s for s, _, _ in fields):
        mine = [(f, t) for s, f, t in fields if s == source]
        arr = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(t).alias("target"), F.col(f).alias("value")) for f, t in mine])
        df = normalize_missing(tables[source].select(*[f for f, _ in mine]), ("None", ""))
        parts.append(df.select(F.lit(source).alias("source_table"), F.inline(arr)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def dangling_reference_audit(tables: dict[str, DataFrame], fields: list[tuple[str, str, str]] = REFERENCE_FIELDS) -> DataFrame:
    """Per reference field: filled values, values pointing to no record, and the most
    frequent value with its share.

    Values are counted per (field, value) first, so the existence check joins distinct
    values only, and a hot value is combined map-side.
    """
    counts = _references(tables, fields).groupBy("source_table", "field", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for name in dict.fromkeys(t for _, _, t in fields):
        ids = normalize_missing(tables[name].select("Id"), ("None", "")).where(F.col("Id").isNotNull())
        ids = ids.select(F.lit(name).alias("target"), F.col("Id").alias("value")).distinct()
        targets = ids if targets is None else targets.unionByName(ids)
    known = targets.withColumn("known", F.lit(True))
    flagged = counts.join(known, ["target", "value"], "left")
    per_field = flagged.groupBy("source_table", "field").agg(
        F.sum("n").alias("filled"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("dangling"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    all_fields = F.array(*[F.struct(F.lit(s).alias("source_table"), F.lit(f).alias("field")) for s, f, _ in fields])
    spine = per_field.sparkSession.range(1).select(F.inline(all_fields))
    out = spine.join(per_field, ["source_table", "field"], "left")
    filled = F.coalesce(F.col("filled"), F.lit(0)).cast("bigint")
    return out.select(
        "source_table",
        "field",
        filled.alias("filled"),
        F.coalesce(F.col("dangling"), F.lit(0)).cast("bigint").alias("dangling"),
        F.col("top.value").alias("top_value"),
        F.when(filled > 0, -F.col("top.neg") / filled).alias("top_share"),
    )


def dangling_reference_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    names = [common.OPPORTUNITIES, common.CONTACTS, common.ACCOUNTS, common.USERS, common.RECORD_TYPES]
    return dangling_reference_audit({n: read_export(spark, folder, n) for n in names})


def same_key_match_audit(accounts: DataFrame, record_types: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """How often the report's same-Id lookups across object types find a match."""

    def audit(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        keys = right.select(F.col("Id").alias("rid")).where(F.col("rid").isNotNull()).distinct()
        j = left.select("Id").join(keys, F.col("Id") == F.col("rid"), "left")
        return j.agg(F.count(F.lit(1)).alias("left_rows"), F.count("rid").alias("matched_rows")).select(
            F.lit(name).alias("join_name"), "left_rows", "matched_rows"
        )

    return audit("account_record_type", accounts, record_types).unionByName(audit("contact_opportunity", contacts, opportunities))


def same_key_match_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return same_key_match_audit(
        common.lookup_table(spark, folder, common.ACCOUNTS),
        common.lookup_table(spark, folder, common.RECORD_TYPES),
        common.contacts(spark, folder),
        common.id_lookup(spark, folder, common.OPPORTUNITIES, []),
    )


# Reference fields that point at users, per source.
USER_ROLE_FIELDS = {
    common.OPPORTUNITIES: ["OwnerId", "CreatedById", "LastModifiedById"],
    common.CONTACTS: [
        "Primary_Implementation_Consultant_Lookup__c",
        "Clinical_Account_Manager_Look_Up__c",
        "Partner_Performance_Manager_Lookup__c",
        "OpEx_Assignment_Look_Up__c",
        "Sales_Rep__c",
    ],
}


def user_assignment_load(opportunities: DataFrame, contacts: DataFrame, users: DataFrame) -> DataFrame:
    """References per (user, role), with the user's name; dangling users included.

    Counted per (user, role) before the name lookup, so the lookup joins one row per pair.
    """
    parts = []
    for df, fields in ((opportunities, USER_ROLE_FIELDS[common.OPPORTUNITIES]), (contacts, USER_ROLE_FIELDS[common.CONTACTS])):
        arr = F.array(*[F.struct(F.lit(f).alias("role"), F.col(f).alias("user_id")) for f in fields])
        parts.append(df.select(F.inline(arr)))
    refs = parts[0].unionByName(parts[1]).where(F.col("user_id").isNotNull())
    counts = refs.groupBy("user_id", "role").agg(F.count(F.lit(1)).alias("references"))
    names = users.select(F.col("Id").alias("user_id"), F.col("Name").alias("user_name"))
    return counts.join(names, "user_id", "left").select("user_id", "role", "user_name", "references")


def user_assignment_load_job(spark: SparkSession, folder: str) -> DataFrame:
    opps = common.distinct_rows(common.opportunities(spark, folder))
    return user_assignment_load(opps, common.contacts(spark, folder), common.lookup_table(spark, folder, common.USERS))


def lake_row_counts(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Run the four ingest jobs into ``lake_root`` and count each landed dataset."""
    root = lake_root or scratch_path(spark, "lake")
    landed = {
        "access_roster": ingest.ingest_access_roster(spark, folder, f"{root}/access_roster"),
        "contacts": ingest.ingest_contacts(spark, folder, f"{root}/contacts"),
        "opportunities": ingest.ingest_opportunities(spark, folder, f"{root}/opportunities"),
        "scorecard": ingest.ingest_scorecard(spark, folder, f"{root}/scorecard"),
    }
    out = None
    for name, df in landed.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _nullish(x: str) -> str:
    return f"NULLIF(NULLIF({x}, 'None'), '')"


_REFS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source_table, '{f}' AS field, '{t}' AS target, {_nullish(chr(34) + f + chr(34))} AS value FROM {s}"
    for s, f, t in REFERENCE_FIELDS
)
_IDS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS target, {_nullish('Id')} AS id FROM {t}" for t in dict.fromkeys(t for _, _, t in REFERENCE_FIELDS)
)
_SPINE_SQL = " UNION ALL ".join(f"SELECT '{s}' AS source_table, '{f}' AS field" for s, f, _ in REFERENCE_FIELDS)
DANGLING_REFERENCE_AUDIT_SQL = f"""
WITH r AS ({_REFS_SQL}),
ids AS ({_IDS_SQL}),
n AS (SELECT source_table, field, target, value, COUNT(*) AS n FROM r WHERE value IS NOT NULL GROUP BY ALL),
k AS (SELECT n.*, EXISTS (SELECT 1 FROM ids WHERE ids.target = n.target AND ids.id = n.value) AS known FROM n),
agg AS (SELECT source_table, field, SUM(n) AS filled, SUM(CASE WHEN known THEN 0 ELSE n END) AS dangling,
               first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_n FROM k GROUP BY ALL)
SELECT s.source_table, s.field, COALESCE(agg.filled, 0) AS filled, COALESCE(agg.dangling, 0) AS dangling, agg.top_value,
       CASE WHEN COALESCE(agg.filled, 0) > 0 THEN agg.top_n / agg.filled END AS top_share
FROM ({_SPINE_SQL}) s LEFT JOIN agg USING (source_table, field)
"""


def _lake(table: str, fields: list[str]) -> str:
    from crmlake.plans.sqltext import lake_select

    return lake_select(table, fields)


SAME_KEY_MATCH_AUDIT_SQL = f"""
SELECT 'account_record_type' AS join_name, COUNT(*) AS left_rows,
       COUNT_IF(a.Id IN (SELECT NULLIF(Id, 'None') FROM crm_record_types WHERE Id <> 'None')) AS matched_rows
FROM (SELECT NULLIF(Id, 'None') AS Id FROM crm_accounts) a
UNION ALL
SELECT 'contact_opportunity', COUNT(*),
       COUNT_IF(c.Id IN (SELECT Id FROM ({_lake('crm_opportunities', OPPORTUNITY_FIELDS)}) o WHERE Id IS NOT NULL))
FROM ({_lake('crm_contacts', CONTACT_FIELDS)}) c
"""

_ROLE_REFS_SQL = " UNION ALL ".join(
    [f"SELECT \"{f}\" AS user_id, '{f}' AS role FROM (SELECT DISTINCT * FROM ({_lake('crm_opportunities', OPPORTUNITY_FIELDS)})) o" for f in USER_ROLE_FIELDS[common.OPPORTUNITIES]]
    + [f"SELECT \"{f}\" AS user_id, '{f}' AS role FROM ({_lake('crm_contacts', CONTACT_FIELDS)}) c" for f in USER_ROLE_FIELDS[common.CONTACTS]]
)
USER_ASSIGNMENT_LOAD_SQL = f"""
SELECT r.user_id, r.role, u.Name AS user_name, COUNT(*) AS "references"
FROM ({_ROLE_REFS_SQL}) r LEFT JOIN (SELECT NULLIF(Id, 'None') AS Id, NULLIF(Name, 'None') AS Name FROM crm_users) u ON r.user_id = u.Id
WHERE r.user_id IS NOT NULL GROUP BY ALL
"""


def _null_marker_sql(table: str, fields: list[str]) -> str:
    blank = f"^{WHITE_SPACE_CLASS}+$"
    parts = []
    for c in fields:
        q = '"' + c + '"'
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({q}) AS nulls, "
            f"COUNT_IF({q} = 'None') AS none_text, COUNT_IF({q} = '') AS empty_text, "
            f"COUNT_IF(regexp_matches({q}, '{blank}')) AS blank_text, COUNT_IF(lower({q}) = 'nan') AS nan_text FROM {table}"
        )
    return " UNION ALL ".join(parts)


NULL_MARKER_AUDIT_SQL = _null_marker_sql(common.CONTACTS, CONTACT_FIELDS) + " UNION ALL " + _null_marker_sql(common.OPPORTUNITIES, OPPORTUNITY_FIELDS)

LAKE_ROW_COUNTS_SQL = f"""
SELECT 'access_roster' AS dataset, COUNT(*) AS rows FROM roster_grid
 WHERE row_no >= 1 AND coalesce(c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11) IS NOT NULL
UNION ALL SELECT 'contacts', COUNT(*) FROM crm_contacts WHERE coalesce({", ".join('"' + c + '"' for c in CONTACT_FIELDS)}) IS NOT NULL
UNION ALL SELECT 'opportunities', COUNT(*) FROM crm_opportunities WHERE coalesce({", ".join('"' + c + '"' for c in OPPORTUNITY_FIELDS)}) IS NOT NULL
UNION ALL SELECT 'scorecard', COUNT(*) FROM scorecard_grid WHERE row_no >= 3 AND c0 IS NOT NULL
"""
