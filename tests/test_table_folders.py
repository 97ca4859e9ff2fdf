"""Tables stored as folders of part files, and values outside their usual range."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir, rows_of_spark
from correspond.plans import table_jobs


def test_streams_read_folders_of_part_files(spark):
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(source):
        if name.split(".")[0] in ("raw_headers", "progress_events", "messages", "failures", "identities"):
            spark.read.parquet(os.path.join(source, name)).coalesce(1).write.parquet(os.path.join(folder, name))
    for job, columns in ((table_jobs.sync_state_stream, ["user_id", "total_messages", "last_msg_uid"]),
                         (table_jobs.header_stream_ingest, ["user_id", "message_id", "subject"])):
        single = rows_of_spark(job(spark, source).select(*columns))
        assert single and rows_of_spark(job(spark, folder).select(*columns)) == single
