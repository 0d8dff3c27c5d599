"""Similar names and changed fields against plain Python, on small made-up rows."""

import random
from crmlake.operators.similar import similar_texts
from crmlake.plans import customers


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_similar_texts_match_all_comparisons(spark):
    pick = random.Random(11)
    left, right = ({"".join(pick.choice("aé, 𝄞b") for _ in range(pick.randint(1, 9))) for _ in range(150)} for _ in range(2))
    for distance in (0, 1, 2, 3):
        found = similar_texts(
            spark.createDataFrame([(t,) for t in left], "a string"), spark.createDataFrame([(t,) for t in right], "b string"), distance
        ).collect()
        expected = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= distance}
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_unknown_roster_names(spark):
    roster = spark.createDataFrame([(n,) for n in ["Roe, An", " roe, an", "Lee, Bo", "Nobody Here", " ", None]], "clinician_name string")
    names = [("1", "Roe, Ann "), ("2", "ROE, ANN"), ("3", "Rae, Ann"), ("4", "Lee, Bo"), ("5", "Lee, Bob"), ("6", ""), ("7", None)]
    names = spark.createDataFrame(names, "contact_id string, provider_full_name string")
    found = customers.roster_name_matches(roster, names)
    assert {tuple(r) for r in found.collect()} == {
        ("roe, an", "roe, ann", 1, 2, 2), ("roe, an", "rae, ann", 2, 2, 1), ("nobody here", None, None, 1, 0),
    }
    assert customers.roster_name_matches(roster.limit(0), names).count() == 0
    assert customers.roster_name_matches(roster, names.limit(0)).count() == 3
