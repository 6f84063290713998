"""Declared schemas of every layer, in declared column order.

All columns are nullable: the feed gives no guarantees, and NULL mostly means
"does not apply to this measurement type".
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw layer: the 23 fields kept from each result, in declared order.
BRONZE_DDL = (
    "fw INT, mver STRING, lts INT, dst_name STRING, af INT, dst_addr STRING, "
    "src_addr STRING, proto STRING, ttl INT, size INT, dup INT, rcvd INT, sent INT, "
    "min_value DOUBLE, max_value DOUBLE, avg_value DOUBLE, msm_id BIGINT, prb_id BIGINT, "
    "event_timestamp BIGINT, msm_name STRING, src_public_ip STRING, "
    "measurement_type STRING, step INT"
)

# Silver ping table, in declared order (note: sent before rcvd, avg before min/max).
SILVER_DDL = (
    "fw INT, mver STRING, af INT, ip_version STRING, dst_addr STRING, src_addr STRING, "
    "proto STRING, ttl INT, size INT, sent INT, rcvd INT, avg_latency_ms DOUBLE, "
    "min_latency_ms DOUBLE, max_latency_ms DOUBLE, msm_id BIGINT, prb_id BIGINT, "
    "event_timestamp BIGINT, event_time TIMESTAMP_NTZ, measurement_type STRING, "
    "packet_loss DOUBLE, is_success INT, is_failed INT, event_date STRING, event_hour INT"
)

# Silver traceroute table: one row per packet.
TRACEROUTE_DDL = (
    "partition INT, offset BIGINT, hop_position INT, packet_position INT, msm_id BIGINT, prb_id BIGINT, "
    "src_addr STRING, dst_addr STRING, event_time TIMESTAMP_NTZ, hop INT, responder STRING, rtt_ms DOUBLE, "
    "reply_size INT, reply_ttl INT"
)

DIM_PROBE_DDL = "prb_id BIGINT, src_addr STRING, fw INT, mver STRING"
DIM_DESTINATION_DDL = "dst_addr STRING, proto STRING, ip_version STRING"
DIM_DATETIME_DDL = (
    "datetime_key STRING, event_date STRING, event_hour INT, event_year INT, "
    "event_month INT, event_day INT, day_period STRING"
)
FACT_DDL = (
    "datetime_key STRING, prb_id BIGINT, dst_addr STRING, total_measurements BIGINT, "
    "successful_measurements BIGINT, failed_measurements BIGINT, avg_latency_ms DOUBLE, "
    "min_latency_ms DOUBLE, max_latency_ms DOUBLE, avg_packet_loss DOUBLE, "
    "availability_rate DOUBLE, failure_rate DOUBLE, avg_packet_size DOUBLE"
)

# A record as a Kafka source delivers it (and as the file-backed topic stores it).
TOPIC_RECORD_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

FEED_FRAME_DDL = "frame_seq BIGINT, received_at TIMESTAMP, frame STRING"


_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BINARY": T.BinaryType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def struct(ddl: str) -> T.StructType:
    """A StructType (all fields nullable) from a flat 'name TYPE, ...' column list."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE_SCHEMA = struct(BRONZE_DDL)
SILVER_SCHEMA = struct(SILVER_DDL)
TRACEROUTE_SCHEMA = struct(TRACEROUTE_DDL)
DIM_PROBE_SCHEMA = struct(DIM_PROBE_DDL)
DIM_DESTINATION_SCHEMA = struct(DIM_DESTINATION_DDL)
DIM_DATETIME_SCHEMA = struct(DIM_DATETIME_DDL)
FACT_SCHEMA = struct(FACT_DDL)
TOPIC_RECORD_SCHEMA = struct(TOPIC_RECORD_DDL)
FEED_FRAME_SCHEMA = struct(FEED_FRAME_DDL)

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_KEY = ["datetime_key", "prb_id", "dst_addr"]

# Feed field names that the raw layer renames; every other field keeps its name.
FEED_TO_BRONZE_NAMES = {
    "min": "min_value",
    "max": "max_value",
    "avg": "avg_value",
    "timestamp": "event_timestamp",
    "from": "src_public_ip",
    "type": "measurement_type",
}
BRONZE_TO_FEED_NAMES = {v: k for k, v in FEED_TO_BRONZE_NAMES.items()}


def feed_name(bronze_column: str) -> str:
    """The payload field name that carries a raw-layer column."""
    return BRONZE_TO_FEED_NAMES.get(bronze_column, bronze_column)
