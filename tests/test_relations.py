"""Relation reports on small hand-computed mail."""

from __future__ import annotations

import datetime as dt

from correspond.functions.components import connected_components
from correspond.operators import relations

DAY = dt.timedelta(days=1)
START = dt.datetime(2014, 1, 1, 12)


def mail(spark, side, rows):
    """Rows of (user, correspondent, message, time), as inbound messages or outbound edges."""
    return spark.createDataFrame([(u, c, f"P{c}", m, t, None) for u, c, m, t in rows],
                                 f"user_id long, {side}_correspondent_id long, {side}_correspondent_name string, "
                                 "message_id string, received timestamp, date timestamp")


def test_response_times(spark):
    inbound = mail(spark, "from", [
        (1, 7, "a", START), (1, 7, "a", START + DAY),              # loaded twice: the earliest time counts
        (1, 7, "b", START + 40 * DAY), (1, 7, "c", None),
        (1, 7, "d", START + 400 * DAY),                            # answered exactly 180 days later: too late
        (1, 8, "e", START), (2, 7, "f", START)])
    outbound = mail(spark, "recipient", [
        (1, 7, "x", START),                                        # the same moment is no answer
        (1, 7, "y", START + 2 * DAY), (1, 7, "z", START + 580 * DAY),
        (1, 8, "y", START + 2 * DAY)])                             # one message to two people
    got = {(r.user_id, r.replier, r.correspondent_id, r.month and (r.month.year, r.month.month)):
           (r.messages, r.answered, r.answered_share, r.mean_hours)
           for r in relations.response_times(inbound, outbound).collect()}
    jan, feb, later = (2014, 1), (2014, 2), (2015, 2)
    assert got == {
        (1, "owner", 7, jan): (1, 1, 1.0, 48.0), (1, "owner", 7, feb): (1, 0, 0.0, None),
        (1, "owner", 7, later): (1, 0, 0.0, None), (1, "owner", 7, None): (3, 1, 1 / 3, 48.0),
        (1, "owner", 8, jan): (1, 1, 1.0, 48.0), (1, "owner", 8, None): (1, 1, 1.0, 48.0),
        (1, "owner", None, jan): (2, 2, 1.0, 48.0), (1, "owner", None, feb): (1, 0, 0.0, None),
        (1, "owner", None, later): (1, 0, 0.0, None), (1, "owner", None, None): (4, 2, 0.5, 48.0),
        (2, "owner", 7, jan): (1, 0, 0.0, None), (2, "owner", 7, None): (1, 0, 0.0, None),
        (2, "owner", None, jan): (1, 0, 0.0, None), (2, "owner", None, None): (1, 0, 0.0, None),
        (1, "correspondent", 7, jan): (2, 2, 1.0, (40 + 38) * 12.0), (1, "correspondent", 7, (2015, 8)): (1, 0, 0.0, None),
        (1, "correspondent", 7, None): (3, 2, 2 / 3, (40 + 38) * 12.0),
        (1, "correspondent", 8, jan): (1, 0, 0.0, None), (1, "correspondent", 8, None): (1, 0, 0.0, None),
        (1, "correspondent", None, jan): (3, 2, 2 / 3, (40 + 38) * 12.0),
        (1, "correspondent", None, (2015, 8)): (1, 0, 0.0, None),
        (1, "correspondent", None, None): (4, 2, 0.5, (40 + 38) * 12.0)}


def test_contact_periods(spark):
    gap = 60 * DAY
    second = dt.timedelta(seconds=1)
    inbound = mail(spark, "from", [
        (1, 7, "a", START + gap), (1, 7, "a", START),              # loaded twice: the earliest time counts
        (1, 7, "b", START + gap), (1, 7, "c", START + 2 * gap + second), (1, 7, "d", None), (2, 7, "e", START)])
    outbound = mail(spark, "recipient", [
        (1, 7, "x", START), (1, 7, "x", START),                    # two addresses of one person
        (1, 7, "y", START + 4 * gap), (1, 7, "z", START + 4 * gap + DAY)])
    got = sorted(tuple(r) for r in relations.contact_periods(inbound, outbound).collect())
    assert got == [
        (1, 7, "P7", 1, START, START + gap, 2, 1, "both"),
        (1, 7, "P7", 2, START + 2 * gap + second, START + 2 * gap + second, 1, 0, "correspondent"),
        (1, 7, "P7", 3, START + 4 * gap, START + 4 * gap + DAY, 0, 2, "owner"),
        (2, 7, "P7", 1, START, START, 1, 0, "correspondent")]


def test_adjacent_correspondents_of_a_crowded_message(spark):
    people = range(2, 2 * relations.CROWD + 50)
    inbound = mail(spark, "from", [(1, 2, "small", START), (1, 2, "alone", START)])
    outbound = mail(spark, "recipient", [(1, p, "crowd", START) for p in people])
    addressed = spark.createDataFrame([(1, "crowd", p, f"P{p}") for p in people] + [(1, "small", 3, "P3")] * 2 +
                                      [(2, "small", 4, "P4")],
                                      "user_id long, message_id string, adjacent_id long, adjacent_name string")
    rows = relations.adjacent_correspondents(inbound, outbound, addressed)
    assert rows.count() == len(people) * (len(people) - 1)
    first = {r.adjacent_id: (r.shared_messages, r.interactions, r.share) for r in rows.where("correspondent_id = 2").collect()}
    assert first[3] == (2, 3, 2 / 3) and first[4] == (1, 3, 1 / 3)


def test_correspondents_are_merged_along_chains(spark):
    directory = spark.createDataFrame(
        [(1, i, n, f"{i}@example.com") for i, n in enumerate(
            ["Ada  Stone", "ada", "A. Stone", "Zed", "Bob Reed", "Cy"], 1)] + [(2, 1, "Ada Stone", "1@example.com")],
        "user_id long, correspondent_id long, correspondent_name string, email_address string")
    pairs = spark.createDataFrame(
        [(1, "2@example.com", "ADA\tstone "), (1, "2@example.com", "Countess Ada"), (1, "3@example.com", "countess ada"),
         (1, "4@example.com", "Ada"), (1, "5@example.com", "Cy"), (1, "9@example.com", "Bob Reed")],
        "user_id long, email_address string, correspondent_name string")
    got = relations.correspondent_merges(directory, pairs).collect()
    assert sorted((r.user_id, r.correspondent_id, r.group_id, r.group_size) for r in got) == [
        (1, 1, 1, 3), (1, 2, 1, 3), (1, 3, 1, 3)]


def test_components_of_long_chains_and_stars(spark):
    links = ([("x", i, i + 1) for i in range(100)] + [("x", 900, 1000 + i) for i in range(300)] +
             [("y", i, i + 2) for i in range(20)] + [("y", 50, 50), ("y", None, 3)])
    found = connected_components(spark.createDataFrame(links, "g string, a long, b long"), ["g"]).collect()
    want = {("x", i): 0 for i in range(101)} | {("x", i): 900 for i in [900, *range(1000, 1300)]} | {
        ("y", i): i % 2 for i in range(22)}
    assert {(r.g, r.node): r.root for r in found} == want and len(found) == len(want)
