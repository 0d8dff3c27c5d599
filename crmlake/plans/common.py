"""Loading the CRM objects as the jobs see them, and run parameters.

Jobs that start from an export folder read each object as its lake snapshot reads back
(``lake_view``): wholly blank rows dropped and the ``None`` marker read as NULL. Jobs
that start from the lake read the landed snapshot and only restore the marker.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.cleaning import lake_view, restore_nulls
from crmlake.plans.vocabulary import NULL_TOKEN
from crmlake.session import AS_OF_CONF, workspace_dir
from crmlake.sources.lake import lake_overwrite, lake_scan, published, read_export

CONTACTS = "crm_contacts"
OPPORTUNITIES = "crm_opportunities"
ACCOUNTS = "crm_accounts"
USERS = "crm_users"
RECORD_TYPES = "crm_record_types"
UPDATES = "opportunity_updates"
ACTIVITIES = "deal_activities"
ROSTER_GRID = "roster_grid"
SCORECARD_GRID = "scorecard_grid"


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An object as its lake snapshot reads back: blank rows dropped, marker read as NULL.

    If ``folder`` is a lake, that is its own snapshot. Finding the blank rows of an export
    takes every column, so it is landed once in the shared workspace. All later jobs and
    sessions read only the columns they use from there, until the export's files change.
    """
    snapshot = os.path.join(folder, name)
    if published(spark, snapshot):
        return restore_nulls(lake_scan(spark, snapshot), NULL_TOKEN)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/{name}.parquet")
    state = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first()
    key = hashlib.sha256(repr((folder, name, *state)).encode()).hexdigest()[:16]
    # Each landing has a folder of its own, so sessions that land at once do not disturb each other.
    versions = os.path.join(workspace_dir(spark), "lake", f"{name}-{key}")
    if not published(spark, f"{versions}/*"):
        lake_overwrite(lake_view(read_export(spark, folder, name), NULL_TOKEN), os.path.join(versions, uuid.uuid4().hex[:12]))
    return lake_scan(spark, published(spark, f"{versions}/*")[0])


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact snapshot: blank rows dropped, marker read as NULL, repeats kept."""
    return landed(spark, folder, CONTACTS)


def opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunity snapshot: blank rows dropped, marker read as NULL, repeats kept."""
    return landed(spark, folder, OPPORTUNITIES)


def lookup_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Users, accounts or record types with the marker read as NULL.

    Their ``Id`` is always set, so no row can be blank and no blank-row check (which
    would read every column) is needed.
    """
    return restore_nulls(read_export(spark, folder, name), NULL_TOKEN)


def id_lookup(spark: SparkSession, folder: str, name: str, fields: list[str]) -> DataFrame:
    """``Id`` and ``fields`` of contacts or opportunities, as a lookup table.

    Only rows with an ``Id`` can ever match a lookup, and a row with an ``Id`` is never
    blank, so the blank-row test (which reads every column) is replaced by ``Id IS NOT
    NULL`` on the raw export: the scan reads just these columns and skips NULL Ids.
    """
    raw = read_export(spark, folder, name, ["Id", *fields]).where(F.col("Id").isNotNull())
    return restore_nulls(raw, NULL_TOKEN)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated rows once (the paged export repeats whole rows)."""
    return df.dropDuplicates()


def run_date(spark: SparkSession, as_of: str | _dt.date | None = None) -> str:
    """The run date of look-back windows and forecasts.

    Taken from the argument, else from the session setting ``crmlake.as_of``, else today's
    date; never from the data, where one date in the future would move every window.
    """
    return str(as_of or spark.conf.get(AS_OF_CONF, None) or _dt.date.today())
