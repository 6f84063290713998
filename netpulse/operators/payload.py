"""What the payload of a result holds beyond the raw layer's 23 fields.

The fixed raw schema drops the measured details: the single packets of pings
and traceroutes, the answers of DNS, HTTP and NTP servers, and whatever the
feed adds later.  These functions read them from topic records, with the same
tolerance as the raw layer: a value of the wrong kind is NULL, never an error.
All of it runs in the JVM on Spark's VARIANT type, without a shuffle before the
final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions import clean_latency, datetime_key, event_date, event_hour, event_time
from netpulse.functions.jsontext import (
    is_array,
    is_json_null,
    is_object,
    kind,
    lenient_double,
    lenient_integer,
    member,
    text_value,
)
from netpulse.operators.silver import PING_TYPE
from netpulse.schemas import BRONZE_COLUMNS, FACT_KEY, feed_name
from netpulse.sources.records import decode_tolerant

TRACEROUTE_TYPE = "traceroute"
SERVICE_TYPES = ("dns", "http", "ntp")
CERTIFICATE_TYPE = "sslcert"
PEM_BODY = r"-----BEGIN [^-]*-----([A-Za-z0-9+/=\s]+)-----END "
# HTTP status codes from here on tell of an error.
HTTP_ERROR = 400


def _elements(value: Column) -> Column:
    """The elements of a JSON array; NULL for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def _double(value: Column) -> Column:
    return lenient_double(value, kind(value))


def _int(value: Column) -> Column:
    return lenient_integer(value, kind(value), 32)


def _text(value: Column) -> Column:
    return text_value(value, kind(value))


def _with_fact_key(rows: DataFrame) -> DataFrame:
    """Rows with a complete key of the hourly fact, and that key."""
    t = event_time("event_timestamp")
    keyed = rows.withColumn("datetime_key", datetime_key(event_date(t), event_hour(t)))
    return keyed.where(F.col("datetime_key").isNotNull() & F.col("prb_id").isNotNull() & F.col("dst_addr").isNotNull())


def traceroute_packets(records: DataFrame) -> DataFrame:
    """One row per packet sent to each hop of a traceroute, with the record and the places it comes from.

    ``hop_position`` and ``packet_position`` count all elements of their list
    from 1.  An unanswered packet is a row without responder and time.  Hops
    that aren't objects with a ``hop`` and a list of packets, and packets that
    aren't objects, give no row.  Narrow and stateless, so it also runs on a
    stream.
    """
    columns = ["msm_id", "prb_id", "src_addr", "dst_addr", "event_timestamp", "measurement_type"]
    traces = decode_tolerant(records, columns=columns, payload=True).where(F.col("measurement_type") == TRACEROUTE_TYPE)
    record = ["partition", "offset", "msm_id", "prb_id", "src_addr", "dst_addr", "event_timestamp"]
    hops = traces.select(*record, F.posexplode(_elements(member(F.col("payload"), "result"))).alias("hop_at", "_hop"))
    hops = hops.select(*record, "hop_at", member(F.col("_hop"), "hop").alias("_number"), member(F.col("_hop"), "result").alias("_sent"))
    packets = hops.where(F.col("_number").isNotNull()).select(
        *record, "hop_at", "_number", F.posexplode(_elements(F.col("_sent"))).alias("packet_at", "_packet")
    )
    fields = {name: member(F.col("_packet"), name) for name in ("from", "rtt", "size", "ttl")}
    return packets.where(is_object(F.col("_packet"))).select(
        "partition",
        "offset",
        (F.col("hop_at") + 1).alias("hop_position"),
        (F.col("packet_at") + 1).alias("packet_position"),
        "msm_id",
        "prb_id",
        "src_addr",
        "dst_addr",
        event_time("event_timestamp").alias("event_time"),
        _int(F.col("_number")).alias("hop"),
        _text(fields["from"]).alias("responder"),
        clean_latency(_double(fields["rtt"])).alias("rtt_ms"),
        _int(fields["size"]).alias("reply_size"),
        _int(fields["ttl"]).alias("reply_ttl"),
    )


def ping_jitter(records: DataFrame) -> DataFrame:
    """Hourly jitter per probe and destination.

    A ping's jitter is the mean difference between the times of each reply and
    the next one; unanswered packets are skipped, and with fewer than two
    replies there is none.  Groups without any jitter keep their row.
    """
    columns = ["prb_id", "dst_addr", "event_timestamp", "measurement_type"]
    pings = decode_tolerant(records, (), columns, payload=True).where(F.col("measurement_type") == PING_TYPE)
    times = F.transform(_elements(member(F.col("payload"), "result")), lambda packet: _double(member(packet, "rtt")))
    pings = pings.select("prb_id", "dst_addr", "event_timestamp", F.filter(times, lambda t: t >= 0).alias("times"))
    steps = F.zip_with(F.slice("times", 2, F.size("times") - 1), F.slice("times", 1, F.size("times") - 1), lambda x, y: F.abs(x - y))
    total = F.aggregate(steps, F.lit(0.0), lambda a, b: a + b)
    jitter = F.when(F.size("times") > 1, total / (F.size("times") - 1))
    return (
        _with_fact_key(pings.withColumn("jitter", jitter))
        .groupBy(*FACT_KEY)
        .agg(
            F.count(F.lit(1)).alias("total_measurements"),
            F.count("jitter").alias("jitter_measurements"),
            F.avg("jitter").alias("avg_jitter_ms"),
            F.max("jitter").alias("max_jitter_ms"),
        )
    )


def service_quality(records: DataFrame) -> DataFrame:
    """Hourly availability and response time of DNS, HTTP and NTP servers per probe and destination.

    A DNS result is one answer, the others are lists of them.  A record with
    at least one response time counts as answered; every response time of a
    group weighs the same.
    """
    columns = ["prb_id", "dst_addr", "event_timestamp", "measurement_type"]
    kind_of = F.col("measurement_type")
    rows = decode_tolerant(records, (), columns, payload=True).where(kind_of.isin(*SERVICE_TYPES))
    result = F.col("result")
    single = F.when(is_object(result), F.array(result))
    rows = rows.withColumn("result", member(F.col("payload"), "result")).withColumn(
        "answers", F.when(kind_of == "dns", single).otherwise(_elements(result))
    )
    time = lambda answer: F.when(kind_of == "ntp", member(answer, "rtt")).otherwise(member(answer, "rt"))
    errors = F.filter("answers", lambda answer: _int(member(answer, "res")) >= HTTP_ERROR)
    rows = rows.select(
        *columns,
        F.filter(F.transform("answers", lambda answer: _double(time(answer))), lambda t: t >= 0).alias("times"),
        F.when(kind_of == "http", F.coalesce(F.size(errors), F.lit(0))).otherwise(0).alias("errors"),
    )
    answered = F.size("times") > 0
    rows = rows.select(
        *columns,
        "errors",
        F.when(answered, F.size("times")).alias("n"),
        F.when(answered, F.aggregate("times", F.lit(0.0), lambda a, b: a + b)).alias("total"),
        F.array_min("times").alias("least"),
        F.array_max("times").alias("most"),
    )
    groups = (
        _with_fact_key(rows)
        .groupBy("datetime_key", "measurement_type", "prb_id", "dst_addr")
        .agg(
            F.count(F.lit(1)).alias("total_measurements"),
            F.count("n").alias("answered_measurements"),
            (F.sum("total") / F.sum("n")).alias("avg_response_ms"),
            F.min("least").alias("min_response_ms"),
            F.max("most").alias("max_response_ms"),
            F.sum(F.greatest("errors", F.lit(0)).cast("bigint")).alias("http_errors"),
        )
    )
    return groups.select(
        "datetime_key",
        "measurement_type",
        "prb_id",
        "dst_addr",
        "total_measurements",
        "answered_measurements",
        (F.col("answered_measurements") / F.col("total_measurements")).alias("availability_rate"),
        "avg_response_ms",
        "min_response_ms",
        "max_response_ms",
        "http_errors",
    )


def certificate_sightings(records: DataFrame) -> DataFrame:
    """Which TLS certificate each destination showed, when, and to how many of the probes that saw one.

    Only the first certificate of a result counts, the destination's own; it
    is known by the SHA-256 of its bytes.  Results whose first certificate
    can't be read are left out.  A certificate that few of a destination's
    probes saw may be an intercepted connection.
    """
    columns = ["prb_id", "dst_addr", "event_timestamp", "measurement_type"]
    rows = decode_tolerant(records, (), columns, payload=True)
    rows = rows.where((F.col("measurement_type") == CERTIFICATE_TYPE) & F.col("dst_addr").isNotNull())
    first = _text(F.get(_elements(member(F.col("payload"), "cert")), F.lit(0)))
    body = F.regexp_replace(F.regexp_extract(first, PEM_BODY, 1), r"\s", "")
    shown = F.try_to_binary(F.nullif(body, F.lit("")), F.lit("base64"))
    rows = rows.select("dst_addr", "prb_id", F.sha2(shown, 256).alias("fingerprint"), event_time("event_timestamp").alias("seen"))
    # One row per probe first, so that a busy destination's results meet only as counts.
    by_probe = (
        rows.where(F.col("fingerprint").isNotNull())
        .groupBy("dst_addr", "fingerprint", "prb_id")
        .agg(F.count(F.lit(1)).alias("records"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    )
    probes = by_probe.groupBy("dst_addr").agg(F.count_distinct("prb_id").alias("destination_probes"))
    sightings = by_probe.groupBy("dst_addr", "fingerprint").agg(
        F.sum("records").alias("records"),
        F.count("prb_id").alias("probes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return sightings.join(probes, "dst_addr").select(
        "dst_addr", "fingerprint", "records", "probes", "destination_probes", "first_seen", "last_seen"
    )


def _value_kind(value: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    simple = kind(value)
    return (
        F.when(is_json_null(value), "null")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(simple == "STRING", "string")
        .when(simple == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def payload_fields(records: DataFrame) -> DataFrame:
    """Every top-level payload field by measurement type and kind of value, with the number of records.

    Names are exact text.  ``in_raw_layer`` tells whether the raw layer reads
    the field, so the rest shows what its fixed schema loses, and new rows or
    kinds show when the feed changes.
    """
    rows = decode_tolerant(records, (), ["measurement_type"], payload=True)
    members = F.explode(F.try_variant_get("payload", "$", "map<string,variant>")).alias("field_name", "_value")
    fields = rows.select("measurement_type", members)
    raw_names = [feed_name(name) for name in BRONZE_COLUMNS]
    counted = fields.groupBy("measurement_type", "field_name", _value_kind(F.col("_value")).alias("value_kind"))
    return counted.agg(F.count(F.lit(1)).alias("records")).withColumn("in_raw_layer", F.col("field_name").isin(*raw_names))
