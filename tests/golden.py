"""A small hand-checked mailbox, written as Parquet tables for the jobs.

Tenant 1 is "Owner One" with me@example.com and alt@example.com; the people
and addresses are made up for the tests.  Tenant 2 reuses a message id and an
address of tenant 1, to show that tenants never mix.
"""

from __future__ import annotations

import datetime as dt
import os

from correspond.sources.tables import (
    ACCOUNTS_SCHEMA,
    FAILURES_SCHEMA,
    IDENTITIES_SCHEMA,
    MESSAGES_SCHEMA,
    RECIPIENTS_SCHEMA,
)

LOADED = dt.datetime(2015, 1, 9, 12, 0)


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def _m(mid, thread, received, name, addr, date=None, user=1):
    r = ts(received)
    return (mid, thread, r, name, addr, f"Subject {mid}", None, None,
            ts(date) if date else r, "g1", user, LOADED)


MESSAGES = [
    _m("m1", "t1", "2014-12-29 10:00:00", "", "me@example.com"),
    _m("m2", "t1", "2014-12-30 10:00:00", "Stone, Ada", "ADA@example.com"),
    _m("m3", "t1", "2015-01-02 10:00:00", "", "alt@example.com"),
    _m("m4", "t2", None, "Ada Stone", "ada@example.org", date="2015-01-05 23:59:00"),
    _m("m5", "t3", "2015-01-06 10:00:00", "News", "news@example.net"),
    _m("m6", "t4", "2015-01-07 10:00:00", "Ada Stone", "ada@example.com"),
    _m("m7", "t5", "2015-01-08 10:00:00", "", "ME@example.com"),
    # Tenant 2: the same message id and Ada's address, in another mailbox.
    _m("m1", "t9", "2014-06-01 10:00:00", "", "two@example.com", user=2),
]


def _r(mid, name, addr, kind, user=1):
    return (mid, name, addr, kind, "g1", user, LOADED)


RECIPIENTS = [
    _r("m1", "Stone, Ada", "ada@example.com", "to"),
    _r("m1", "", "Bob@example.com", "cc"),
    _r("m2", "", "me@example.com", "to"),
    _r("m2", "", "alt@example.com", "cc"),
    _r("m3", "Addie", "ada@example.com", "to"),
    _r("m3", "Ada Stone", "ada@example.org", "cc"),
    _r("m3", "", "me@example.com", "bcc"),
    _r("m4", "", "me@example.com", "bcc"),
    _r("m5", "", "me@example.com", "to"),
    _r("m6", "", "list@example.net", "to"),
    _r("m7", "Cy Reed", "cy@example.com", "to"),
    _r("m1", "Someone Else", "ada@example.com", "to", user=2),
]

ACCOUNTS = [(1, "Owner One", LOADED, None), (2, "Owner Two", LOADED, None)]
IDENTITIES = [(1, "google", "g1", "me@example.com"), (1, "google", "g2", "alt@example.com"),
              (2, "google", "g3", "two@example.com")]


def write_golden(spark, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows, schema in (("messages", MESSAGES, MESSAGES_SCHEMA),
                               ("recipients", RECIPIENTS, RECIPIENTS_SCHEMA),
                               ("accounts", ACCOUNTS, ACCOUNTS_SCHEMA),
                               ("identities", IDENTITIES, IDENTITIES_SCHEMA),
                               ("failures", [], FAILURES_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
