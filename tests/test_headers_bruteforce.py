"""Header jobs over the landed tables against plain-Python versions of the rules."""

from __future__ import annotations

import collections
import datetime as dt
import re
from email.utils import parsedate_tz

import pytest

from conftest import data_dir
from correspond.plans import ingest
from correspond.sources.tables import read_table

_MSGID = re.compile(r"(?<![\w-])X-GM-MSGID (\d+)")
_THRID = re.compile(r"(?<![\w-])X-GM-THRID (\d+)")
_UID = re.compile(r"(?<![\w-])UID (\d+)")


def _records(spark, folder):
    for r in read_table(spark, folder, "raw_headers").collect():
        m, t, u = _MSGID.search(r.envelope), _THRID.search(r.envelope), _UID.search(r.envelope)
        if m and t and u:
            yield r, format(int(m.group(1)), "x")


def _fields(block: str):
    out = []
    for piece in re.split(r"\r?\n(?![ \t])", block):
        first = re.split(r"\r?\n", piece, maxsplit=1)[0]
        if not piece or piece[0] in " \t\r\n" or ":" not in first:
            continue
        name, rest = piece.split(":", 1)
        value = re.sub(r"\r?\n", "", rest).strip(" \t\r\n")
        out.append((name, value))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_header_fields_match_python_split(spark, scale):
    folder = data_dir(scale)
    want = collections.Counter()
    for r, mid in _records(spark, folder):
        for pos, (name, value) in enumerate(_fields(r.header_block), start=1):
            want[(r.user_id, mid, pos, name, value)] += 1
    got = collections.Counter(tuple(x) for x in ingest.header_fields(spark, folder).collect())
    assert got == want


def _time(text: str):
    text = re.sub(r"\([^)]*\)", " ", text)
    parts = parsedate_tz(text)
    if parts is None or parts[9] is None:
        return None
    year = parts[0]
    if year < 100:
        year += 2000 if year < 50 else 1900
    try:
        local = dt.datetime(year, *parts[1:6])
    except ValueError:
        return None
    t = local - dt.timedelta(seconds=parts[9])
    return None if t == dt.datetime(1970, 1, 1) else t


def _latest(values, received):
    times = [_time(v.rsplit(";", 1)[-1] if received else v) for v in values]
    times = [t for t in times if t is not None]
    return max(times) if times else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_header_times_match_python_parse(spark, scale):
    folder = data_dir(scale)
    want = collections.Counter()
    for r, mid in _records(spark, folder):
        fields = _fields(r.header_block)
        date = _latest([v for n, v in fields if n.lower() == "date"], False)
        received = _latest([v for n, v in fields if n.lower() == "received"], True)
        want[(r.user_id, mid, date, received)] += 1
    got = collections.Counter(tuple(x) for x in ingest.header_times(spark, folder).collect())
    assert got == want
