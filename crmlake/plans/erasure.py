"""Erasing people who asked to be forgotten from a lake's contacts and opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parse import ident, trim_ws_sql
from crmlake.operators.cleaning import mark_missing
from crmlake.operators.joins import attr_name, role_lookups
from crmlake.plans import common
from crmlake.plans.contacts import contact_duplicate_clusters, contact_keys
from crmlake.plans.layouts import OPPORTUNITY_LOOKUPS
from crmlake.plans.vocabulary import NULL_TOKEN
from crmlake.session import stored
from crmlake.sources.lake import lake_replace

#: Opportunity fields that name a contact, and the one that holds a contact's e-mail address.
CONTACT_ROLES = [field for _, field, table, _ in OPPORTUNITY_LOOKUPS if table == "contacts"]
CONTACT_EMAIL = "Customer_point_of_contact_Email__c"


def same_people(contacts: DataFrame, asked: DataFrame) -> DataFrame:
    """``contact_id`` of the contacts in ``asked`` and of all their duplicates, and whether they ``asked``.

    ``asked`` has a column ``contact_id``; ids that no contact has are left out.
    """
    asked = contacts.select(F.col("Id").alias("contact_id")).join(asked, "contact_id", "left_semi")
    clusters = stored(contact_duplicate_clusters(contacts), "clusters")
    named = clusters.join(asked, "contact_id", "left_semi").select("cluster_id")
    duplicates = clusters.join(named, "cluster_id", "left_semi").select("contact_id", F.lit(False).alias("asked"))
    return asked.withColumn("asked", F.lit(True)).union(duplicates).groupBy("contact_id").agg(F.max("asked").alias("asked"))


def without_people(contacts: DataFrame, forgotten: DataFrame) -> DataFrame:
    """The contacts whose Id is not in ``forgotten``.

    Rows without an Id go if they share an e-mail address or mobile number with a forgotten contact.
    """
    left = contacts.join(forgotten, F.col("Id") == F.col("contact_id"), "left_anti")
    gone = contact_keys(contacts).join(forgotten, F.col("Id") == F.col("contact_id"), "left_semi")
    unnamed = contact_keys(left.where("Id is null").select(F.struct("*").alias("Id"), "Email", "MobilePhone"))
    for key in ("email_key", "phone_key"):
        unnamed = unnamed.join(gone.select(key), key, "left_anti")
    return left.where("Id is not null").union(unnamed.select("Id.*"))


def without_references(deals: DataFrame, forgotten: DataFrame, emails: DataFrame) -> DataFrame:
    """All opportunities, without the cells that hold the Id or e-mail address of a forgotten contact.

    ``forgotten`` has each ``contact_id`` once, and ``emails`` each ``email_key`` (see ``contact_keys``).
    """
    address = "__address"
    found = deals.withColumn(address, F.lower(F.expr(trim_ws_sql(ident(CONTACT_EMAIL)))))
    roles = [(field, field, "forgotten", ("contact_id",)) for field in CONTACT_ROLES]
    found = role_lookups(found, {"forgotten": forgotten}, roles, key="contact_id", spread_by=["Id"])
    found = role_lookups(found, {"emails": emails}, [(CONTACT_EMAIL, address, "emails", ("email_key",))], key="email_key", spread_by=["Id"])
    hits = {field: attr_name(field, "contact_id") for field in CONTACT_ROLES} | {CONTACT_EMAIL: attr_name(CONTACT_EMAIL, "email_key")}
    return found.selectExpr(*[f"if({ident(hits[c])} IS NULL, {ident(c)}, NULL) AS {ident(c)}" if c in hits else ident(c) for c in deals.columns])


def forget_people(spark: SparkSession, lake: str, asked: DataFrame) -> DataFrame:
    """Replace the contact and opportunity snapshots of ``lake`` by versions without the people in ``asked``.

    ``asked`` has the Ids of contacts as ``contact_id``. Contacts linked to them through shared
    e-mail addresses or mobile numbers are the same person and go too. Returns one row for each
    forgotten contact: whether this Id itself ``asked``, and in how many opportunity cells it was
    ``cleared``. The contacts are replaced last, so a run that was cut short can be repeated.
    Exports that were landed in the lake, and copies made of it elsewhere, stay as they are.
    """
    contacts, deals = common.contacts(spark, lake), common.opportunities(spark, lake)
    people = stored(same_people(contacts, asked), "same-people")
    cells = deals.select(F.explode(F.array(*CONTACT_ROLES)).alias("contact_id")).where("contact_id is not null")
    counts = cells.groupBy("contact_id").agg(F.count("*").alias("cleared"))
    forgotten = people.join(counts, "contact_id", "left").select("contact_id", "asked", F.coalesce("cleared", F.lit(0)).alias("cleared"))
    forgotten = stored(forgotten, "forgotten-people")
    ids = forgotten.select("contact_id")
    emails = contact_keys(contacts).join(ids, F.col("Id") == F.col("contact_id"), "left_semi").select("email_key")
    cleared = without_references(deals, forgotten.where("cleared > 0").select("contact_id"), emails.where("email_key is not null").distinct())
    lake_replace(mark_missing(cleared, NULL_TOKEN), f"{lake}/{common.OPPORTUNITIES}")
    lake_replace(mark_missing(without_people(contacts, ids), NULL_TOKEN), f"{lake}/{common.CONTACTS}")
    return forgotten
