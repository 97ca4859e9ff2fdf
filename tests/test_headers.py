"""Header extraction: ids, fields, times, encoded words and address lists.

All header records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from correspond.plans.ingest import ingest_into_facts
from correspond.sources.landed import read_landed_headers
from correspond.sources.tables import (
    RAW_HEADERS_SCHEMA,
)

LANDED = dt.datetime(2015, 1, 9, 12, 0)


def raw(spark, rows):
    return spark.createDataFrame(
        [(1, "g1", env, block, LANDED + dt.timedelta(seconds=i)) for i, (env, block)
         in enumerate(rows)], RAW_HEADERS_SCHEMA)


def block(*lines: str) -> str:
    return "\r\n".join(lines) + "\r\n\r\n"


def test_landed_json_records_read_with_declared_schema(spark, scratch_dir):
    b = block("From: Ann <ann@example.com>", "Subject: hi")
    df = raw(spark, [("1 (X-GM-MSGID 10 X-GM-THRID 10 UID 1)", b)])
    df.write.json(scratch_dir + "/landed")
    back = read_landed_headers(spark, scratch_dir + "/landed", fmt="json")
    assert back.schema == RAW_HEADERS_SCHEMA
    assert back.collect() == df.collect()
