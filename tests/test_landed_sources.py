"""Landed-file readers: exact round trips from the stored tables through landed files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.operators import timesheets
from ledgerlake.sources.tables import read_documents_json, read_table

RECORD_FIELDS = ["id", "user_id", "jobcode_id", "created_by_user_id", "state", "start", "end", "duration", "date",
                 "tz", "type", "on_the_clock", "notes", "last_modified"]


def test_documents_json_round_trip(spark, sf_small, scratch):
    docs = read_table(spark, sf_small, "txn_documents")
    # Land the documents as one JSON array per corp and entity.
    arrays = (docs.groupBy("Corp", "entity")
              .agg(F.to_json(F.collect_list(F.struct(*[c for c in docs.columns if c not in ("Corp", "entity")])))
                   .alias("value")))
    arrays.write.partitionBy("Corp", "entity").text(f"{scratch}/docs")
    back = read_documents_json(spark, f"{scratch}/docs")
    assert back.count() == docs.count()
    keys = ["Corp", "entity", "Id", "TxnDate", "TotalAmt", "Line"]
    assert Counter(map(repr, back.select(*keys).collect())) == Counter(map(repr, docs.select(*keys).collect()))
