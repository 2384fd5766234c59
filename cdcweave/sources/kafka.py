"""Change events on Kafka topics, as Avro records keyed by ROWKEY.

Needs Spark's Kafka and Avro connector packages on the classpath
(``spark-sql-kafka-0-10`` and ``spark-avro``).  The functions build plain
Structured Streaming plans: the topic is read with the ``kafka`` source, ROWKEY
taken from the message key and the other columns from the Avro value; published
stages are written back the same way. Values carry the frame of a schema
registry: a zero byte and the schema's number in four bytes, before the Avro data.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.sources.changes import ENVELOPE_COLUMNS, PAYLOAD

KEY = "ROWKEY"
FRAME_BYTES = 5


def envelope_avro_schema(binary: bool = False, name: str = "ChangeEvent") -> str:
    """Avro schema of a change event's value: nullable strings and the payload; ROWKEY is the message key."""
    payload = ["null", "bytes" if binary else "string"]
    fields = [{"name": c, "type": ["null", "string"], "default": None} for c in ENVELOPE_COLUMNS if c != KEY]
    fields.append({"name": PAYLOAD, "type": payload, "default": None})
    return json.dumps({"type": "record", "name": name, "fields": fields})


def unframed(value: Column) -> Column:
    """Avro data of a registry-framed value; null for a value without such a frame."""
    is_framed = F.substring(value, 1, 1) == F.lit(b"\x00")
    return F.when(is_framed & (F.octet_length(value) >= FRAME_BYTES), F.substring(value, FRAME_BYTES + 1, 2**31 - 1))


def framed(data: Column, schema_id: int) -> Column:
    """Avro data behind the frame that names its schema in the registry."""
    return F.concat(F.lit(b"\x00" + schema_id.to_bytes(4, "big")), data)


def _avro():
    from pyspark.sql.avro import functions as avro
    return avro


def read_kafka_changes(spark: SparkSession, bootstrap_servers: str, topic: str, binary: bool = False,
                       avro_schema: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Stream of change events from a topic, under the fixed envelope."""
    schema = avro_schema or envelope_avro_schema(binary)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    decoded = raw.select(_avro().from_avro(unframed(F.col("value")), schema, {"mode": "PERMISSIVE"}).alias("e"),
                         F.col("key").cast("string").alias(KEY))
    return decoded.select(*[F.col(KEY) if c == KEY else F.col("e")[c].alias(c) for c in (*ENVELOPE_COLUMNS, PAYLOAD)])


def to_kafka_messages(df: DataFrame, schema_id: int, key: str = KEY) -> DataFrame:
    """Rows as Kafka messages: ``key`` as the message key, the other columns as framed Avro.

    ``schema_id`` is the number under which the registry holds the rows' schema.
    """
    value = _avro().to_avro(F.struct(*[F.col(c) for c in df.columns if c != key]))
    return df.select(F.col(key).cast("string").alias("key"), framed(value, schema_id).alias("value"))


def write_kafka_stage(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, schema_id: int, key: str = KEY):
    """Publish a streaming stage to a topic, keyed by ROWKEY, with a checkpoint."""
    return (to_kafka_messages(df, schema_id, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
