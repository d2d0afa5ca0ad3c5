"""Links between misspelt passengers against a comparison of all pairs. The passengers are made up."""

import random

from lifeboat.operators.same_person import _looked_up, same_people

SCHEMA = "PassengerId long, Name string, Ticket string, Age double, Fare double, person string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def by_hand(rows):
    person = {row[0]: row[0] for row in rows}

    def root(x):
        while person[x] != x:
            x = person[x]
        return x

    for key, name, *booking, _ in rows:
        for other, other_name, *other_booking, _ in rows:
            if name is None or other_name is None or str(booking) != str(other_booking):
                continue
            if edits(name.strip().lower(), other_name.strip().lower()) <= 2:
                a, b = sorted((root(key), root(other)))
                person[b] = a
    roots = {key: root(key) for key in person}
    return sorted((key, top, sum(top == x for x in roots.values())) for key, top in roots.items())


def test_links_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    names = ["Ånders, Mr. Jon", "Anders, Mrs. Jon (Åsa)", "Brown, Miss. Ada", "Li", "Lee", "O", "", "Vanderbilt, Master. 👍"]

    def misspelt(name):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "x", "é"]) + name[at + rng.randrange(2) :]
        return rng.choice([name, f" {name.upper()}\t"])

    bookings = [("T1", 30.0, 8.5), ("T1", None, 8.5), ("T1", 8.5, None), (None, float("nan"), 0.0), ("POOL", None, None)]
    rows = [(rng.randrange(1, 150), misspelt(rng.choice(names)), *rng.choice(bookings), "clash") for _ in range(170)]
    rows += [(200, None, "T1", 30.0, 8.5, ""), (201, None, "T1", 30.0, 8.5, ""), *rows[:9]]
    found = same_people(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == by_hand(rows)
    assert same_people(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_name_is_looked_up_in_few_places(spark):
    # Made-up names. Five places in equally long names, four and three in those shorter by one and two.
    names = spark.createDataFrame([(1, 7, "Braund, Mr. Owen", 16), (2, 8, "Heikkinen, Miss. Laina", 22)], "person long, booking long, name string, length int")
    assert _looked_up(names).groupBy("person").count().filter("count > 12").isEmpty()
