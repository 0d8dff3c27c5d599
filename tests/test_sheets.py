"""CSV tabs and exports read back with order, tab names and cells kept exactly."""

import csv
import os

from crmlake.plans import ingest
from crmlake.sources.sheets import read_sheet_csv


def test_read_sheet_csv_keeps_order_per_tab(spark, tmp_path):
    # Invented spreadsheet rows for the test.
    tabs = {
        "North Site": ['ID,First Name,Notes', '1,Ann,"multi\nline"', ',,', '2,"Bo, Jr",', '3,Zoë,x,extra'],
        "South": ['ID,First Name,Notes', '7,Cy,'],
    }
    for name, lines in tabs.items():
        with open(os.path.join(tmp_path, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    grid = read_sheet_csv(spark, str(tmp_path), width=3).repartition(4)
    rows = sorted((r["sheet"], r["row_no"], r["c0"], r["c1"], r["c2"]) for r in grid.collect())
    assert rows == [
        ("North Site", 0, "ID", "First Name", "Notes"),
        ("North Site", 1, "1", "Ann", "multi\nline"),
        ("North Site", 2, None, None, None),
        ("North Site", 3, "2", "Bo, Jr", None),
        ("North Site", 4, "3", "Zoë", "x"),
        ("South", 0, "ID", "First Name", "Notes"),
        ("South", 1, "7", "Cy", None),
    ]


def test_csv_pages_land_as_one_snapshot(spark, tmp_path):
    # Invented cells with every character that CSV treats in its own way.
    rows = [("1", 'He said "hi", ok', "a\\"), ("2", " padded ", ""), ("", "", ""), ("3", "two\nlines", "None"), ("3", "two\nlines", "None")]
    pages = tmp_path / "notes"
    pages.mkdir()
    for page, part in enumerate((rows[:2], rows[2:])):
        with open(pages / f"{page}.csv", "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([("Id", "Text", "More"), *part])
    found = ingest.land_csv_exports(spark, {"notes": str(pages)}, str(tmp_path / "lake"))
    assert {tuple(r) for r in found.collect()} == {("notes", "Id", 4, 0, 4), ("notes", "Text", 4, 0, 16 + 8 + 9 + 9), ("notes", "More", 4, 3, 2)}
    landed = spark.read.parquet(str(tmp_path / "lake" / "notes")).collect()
    assert sorted(map(tuple, landed)) == sorted(tuple(c or "None" for c in r) for r in rows if any(r))
