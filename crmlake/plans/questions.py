"""SQL over the landed CRM snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake.plans import common

#: Deactivated users who still own open deals.
OPEN_DEALS_OF_FORMER_USERS = """
SELECT u.Id AS user_id, u.Name AS user_name, u.Email AS email,
       count(DISTINCT o.Id) AS open_deals, count(DISTINCT o.AccountId) AS accounts
FROM users u JOIN opportunities o ON o.OwnerId = u.Id
WHERE u.IsActive = 'False' AND o.IsClosed = 'False'
GROUP BY u.Id, u.Name, u.Email
"""


def snapshot_views(spark: SparkSession, folder: str) -> None:
    """Make the snapshots known to the session's SQL, missing cells as NULL and without blank rows.

    The temporary views are ``record_types``, ``users``, ``accounts``, ``contacts`` and
    ``opportunities``; views of these names are replaced.
    """
    common.lookup_table(spark, folder, common.RECORD_TYPES).createOrReplaceTempView("record_types")
    common.lookup_table(spark, folder, common.USERS).createOrReplaceTempView("users")
    common.lookup_table(spark, folder, common.ACCOUNTS).createOrReplaceTempView("accounts")
    common.contacts(spark, folder).createOrReplaceTempView("contacts")
    common.opportunities(spark, folder).createOrReplaceTempView("opportunities")


def sql_over_snapshots_job(spark: SparkSession, folder: str, question: str = OPEN_DEALS_OF_FORMER_USERS) -> DataFrame:
    """The rows that a SELECT statement over the snapshots returns."""
    snapshot_views(spark, folder)
    return spark.sql(question)


OPEN_DEALS_OF_FORMER_USERS_SQL = """
SELECT u.Id AS user_id, NULLIF(u.Name, 'None') AS user_name, NULLIF(u.Email, 'None') AS email,
       COUNT(DISTINCT o.Id) FILTER (WHERE o.Id <> 'None') AS open_deals,
       COUNT(DISTINCT o.AccountId) FILTER (WHERE o.AccountId <> 'None') AS accounts
FROM crm_users u JOIN crm_opportunities o ON o.OwnerId = u.Id AND u.Id <> 'None'
WHERE u.IsActive = 'False' AND o.IsClosed = 'False'
GROUP BY ALL
"""
