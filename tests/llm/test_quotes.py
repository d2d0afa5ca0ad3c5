"""Reply links found from quoted lines. The messages are made up for the test."""

import pytest
from pyspark.sql import functions as F

from lifeboat.llm import quotes


def test_replies_follow_their_quotes(spark, monkeypatch):
    monkeypatch.setattr(quotes, "MESSAGES_PER_SPAN", 2)
    rows = [
        (1, "Shall we meet?\nAt noon"),
        (2, "On Monday Ann wrote:\n> Shall  we MEET?\n> At noon\nYes, gladly"),
        (3, "> > Shall we meet?\n> Yes, gladly\nSee you"),
        (4, "Shall we meet?\nOr not"),
        (5, "> Shall we meet?\n> Or not\nNo"),
        (6, "> See you\nLater"),
        (7, "> never written anywhere\nHello"),
        (8, None),
        (None, "> Hello\nno id"),
        (9, ""),
        (9, ""),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    found = sorted(map(tuple, quotes.conversations(messages).collect()), key=lambda r: (r[2] is None, r[2]))
    assert found == [
        (1, 0, 1, None, "Shall we meet?\nAt noon"),
        (1, 1, 2, 1, "Yes, gladly"),
        (1, 2, 3, 2, "See you"),
        (4, 0, 4, None, "Shall we meet?\nOr not"),
        (4, 1, 5, 4, "No"),
        (1, 3, 6, 3, "Later"),
        (7, 0, 7, None, "Hello"),
        (8, 0, 8, None, None),
        (9, 0, 9, None, ""),
        (9, 0, 9, None, ""),
        (None, 0, None, None, "no id"),
    ]
    assert quotes.conversations(messages.limit(0)).count() == 0


@pytest.mark.parametrize("span", [2, 10_000])
def test_common_lines_do_not_move_replies_to_other_threads(spark, monkeypatch, span):
    monkeypatch.setattr(quotes, "MESSAGES_PER_SPAN", span)
    common = "This message and its attachments are meant for the named persons only"
    rows = [
        (1, f"Is it ready?\n{common}"),
        (2, f"Lunch?\nSoup today\n{common}"),
        (3, f"> Is it ready?\n> {common}\nYes"),
        (4, f"> Soup today\n> {common}\nFine"),
        (5, f"New topic\n{common}"),
        (6, f"> Is it ready?\n> {common}\nAlmost"),
        (7, f"> Lunch?\n> {common}\nNo"),
    ]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: 2, 5: None, 6: 1, 7: 2}


def test_short_common_replies_are_told_apart_by_what_they_quote(spark):
    rows = [
        (1, "When is the boat leaving?"),
        (2, "Who has the keys?"),
        (3, "> When is the boat leaving?\nOk"),
        (4, "> Who has the keys?\nOk"),
        (5, ">> When is the boat leaving?\n> Ok\nAt nine"),
        (6, "Someone wrote\n>> Who has the keys?\n> Ok\nAnn"),
    ] + [(n, "Ok") for n in range(10, 60)] + [(60, ">> When is the boat leaving?\n> Ok\nSoon")]
    frame = spark.createDataFrame(rows, "message_id long, text string").withColumn("parent_id", F.lit("clash"))
    parents = {r.message_id: r.parent_id for r in quotes.conversations(frame).collect() if r.parent_id}
    assert parents == {3: 1, 4: 2, 5: 3, 6: 4, 60: 3}
