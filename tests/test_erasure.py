"""Forgetting made-up people: their contacts, duplicates and references go, all else stays."""

from crmlake.plans import common, erasure
from crmlake.plans.erasure import CONTACT_EMAIL, CONTACT_ROLES
from crmlake.sources.lake import lake_overwrite, lake_scan

#: Id, Email, MobilePhone, Name. 1 asks; 2 shares its address, and 3 the number of 2.
PEOPLE = [
    ("1", "Ann@x.test", "None", "Ann"),
    ("2", " ann@x.test ", "555-0100 22", "Ann B."),
    ("3", "None", "(555) 010022", "None"),
    ("4", "bob@x.test", "555 0100", "Bob"),
    ("4", "bob@x.test", "555 0100", "Bob"),
    ("None", "ANN@x.test", "None", "no id, same person"),
    ("None", "None", "None", "no id"),
]
#: Id, the four roles, e-mail address, Name.
DEALS = [
    ("a", "1", "4", "3", "None", "ANN@X.test ", "one"),
    ("a", "1", "4", "3", "None", "ANN@X.test ", "one"),
    ("b", "None", "1", "9", "1", "bob@x.test", "None"),
    ("None", "4", "None", "None", "None", "None", ""),
]


def test_people_and_their_duplicates_are_forgotten(spark, tmp_path):
    lake = str(tmp_path)
    lake_overwrite(spark.createDataFrame(PEOPLE, ["Id", "Email", "MobilePhone", "Name"]), f"{lake}/{common.CONTACTS}")
    lake_overwrite(spark.createDataFrame(DEALS, ["Id", *CONTACT_ROLES, CONTACT_EMAIL, "Name"]), f"{lake}/{common.OPPORTUNITIES}")
    asked = spark.createDataFrame([("1",), ("1",), ("7",), (None,)], "contact_id string")

    found = erasure.forget_people(spark, lake, asked)
    assert sorted(map(tuple, found.collect())) == [("1", True, 4), ("2", False, 0), ("3", False, 2)]
    contacts = lake_scan(spark, f"{lake}/{common.CONTACTS}").collect()
    assert sorted(map(tuple, contacts)) == sorted([PEOPLE[3], PEOPLE[4], PEOPLE[6]])
    deals = lake_scan(spark, f"{lake}/{common.OPPORTUNITIES}").collect()
    cleared = ("a", "None", "4", "None", "None", "None", "one")
    assert sorted(map(tuple, deals)) == sorted([cleared, cleared, ("b", "None", "None", "9", "None", "bob@x.test", "None"), DEALS[3]])

    assert erasure.forget_people(spark, lake, asked).count() == 0
    assert lake_scan(spark, f"{lake}/{common.CONTACTS}").count() == 3
