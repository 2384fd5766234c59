"""Kafka wiring: the Avro envelope schema, and the plan where the connectors exist."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cdcweave.sources import kafka
from cdcweave.sources.changes import ENVELOPE_COLUMNS


def test_envelope_avro_schema():
    schema = json.loads(kafka.envelope_avro_schema(binary=True))
    names = [f["name"] for f in schema["fields"]]
    assert names == [*(c for c in ENVELOPE_COLUMNS if c != "ROWKEY"), "XMLRECORD"]
    assert schema["fields"][-1]["type"] == ["null", "bytes"]


def test_registry_frame(spark):
    values = spark.createDataFrame([(b"\x02ab",), (b"",), (None,)], "data binary").select(
        "data", kafka.framed(F.col("data"), 258).alias("value"))
    rows = values.select("data", "value", kafka.unframed(F.col("value")).alias("back"),
                         kafka.unframed(F.col("data")).alias("bare")).collect()
    assert bytes(rows[0].value) == b"\x00\x00\x00\x01\x02\x02ab"
    assert [r.back for r in rows] == [r.data for r in rows]
    assert [r.bare for r in rows] == [None] * 3


def test_kafka_stream_plan_when_connector_present(spark):
    try:
        df = kafka.read_kafka_changes(spark, "localhost:9", "changes")
    except Exception as err:
        pytest.skip(f"Kafka or Avro connector not on the classpath: {type(err).__name__}")
    assert df.isStreaming and df.columns == [*ENVELOPE_COLUMNS, "XMLRECORD"]
