"""The hand-checked mailbox: directory, counts, owed mail and weeks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from golden import write_golden
from correspond.plans import jobs
from correspond.plans.mailbox import Mailbox
from correspond.operators import correspondent, reports

AS_OF = "2015-01-10"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_golden(spark, os.path.join(str(tmp_path_factory.mktemp("golden")), "tables"))


def test_directory(spark, folder):
    rows = jobs.all_correspondents(spark, folder).where("user_id = 1").collect()
    got = [(r.correspondent_id, r.correspondent_name, r.email_address) for r in rows]
    assert got == [
        (1, "Ada Stone", "ada@example.com"),
        (1, "Ada Stone", "ada@example.org"),
        (2, "Bob@example.com", "bob@example.com"),
        (3, "Owner One", "alt@example.com"),
        (3, "Owner One", "me@example.com"),
    ]


def test_tenants_never_mix(spark, folder):
    rows = jobs.all_correspondents(spark, folder).where("user_id = 2").collect()
    assert [(r.correspondent_name, r.email_address) for r in rows] == [
        ("Owner Two", "two@example.com"), ("Someone Else", "ada@example.com")]
    inbound = jobs.inbound_messages(spark, folder).where("user_id = 1")
    assert sorted(r.message_id for r in inbound.collect()) == ["m2", "m4"]


def test_edges(spark, folder):
    out = jobs.outbound_edges(spark, folder).where("user_id = 1").collect()
    names = sorted(r.recipient_correspondent_name for r in out)
    assert names == ["Ada Stone", "Ada Stone", "Ada Stone", "Bob@example.com"]


def test_stats(spark, folder):
    mb = Mailbox.from_folder(spark, folder)
    stats = reports.correspondent_stats(mb.activity, mb.peaks("2006-01-01"), AS_OF,
                                        "2014-01-10")
    by_name = {r.correspondent_name: r for r in stats.where("user_id = 1").collect()}
    ada, bob = by_name["Ada Stone"], by_name["Bob@example.com"]
    assert (ada.total_sent, ada.total_received) == (3, 2)
    assert ada.recv_sent_ratio == pytest.approx(2 / 3)
    assert ada.owed_mail is True and ada.days_owed == 5
    assert (bob.total_sent, bob.total_received, bob.recv_sent_ratio) == (1, 0, 0.0)
    assert bob.first_contact is None and bob.owed_mail is None and bob.days_owed == 0


def test_weeks_split_at_new_year(spark, folder):
    mb = Mailbox.from_folder(spark, folder)
    daily = correspondent.correspondent_daily(mb.inbound, mb.outbound, "Ada Stone")
    weekly = correspondent.correspondent_weekly(daily).where("user_id = 1").orderBy("dt")
    got = [(r.dt, r.messages_received, r.messages_sent) for r in weekly.collect()]
    assert got == [(dt.date(2014, 12, 31), 1, 1), (dt.date(2015, 1, 2), 0, 2)]


def test_top_correspondents_needs_more_than_five_sent(spark, folder):
    assert jobs.top_correspondents(spark, folder).count() == 0
