"""What the columns of a report table hold, from made-up rows."""

from crmlake.plans.reports import table_profile


def test_equal_numbers_and_nan_count_once(spark):
    nan = float("nan")
    rows = [(0.0, "a", 1), (-0.0, "A", None), (nan, "a ", 1), (nan, None, 2), (1.5, "", None)]
    found = table_profile(spark.createDataFrame(rows, "x float, t string, n int"), "made up").collect()
    assert sorted(map(tuple, found)) == [("made up", "n", 5, 3, 2), ("made up", "t", 5, 4, 4), ("made up", "x", 5, 5, 3)]


def test_a_report_without_rows_has_zeros(spark):
    found = table_profile(spark.createDataFrame([], "x float, t string"), "empty").collect()
    assert sorted(map(tuple, found)) == [("empty", "t", 0, 0, 0), ("empty", "x", 0, 0, 0)]
