"""Reports over the feed frames and topic records of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netpulse.operators import payload
from netpulse.session import run_dir
from netpulse.sources import frames as fr
from netpulse.sources import records as rec
from netpulse.sources.tables import quarantine, read_table


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_frames")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept feed frames split into event type and payload."""
    return fr.envelope_unwrap(_frames(spark, data_dir))


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed frames that unwrapping drops, with the reason, written to a quarantine table."""
    return quarantine(
        fr.rejected_frames(_frames(spark, data_dir)), f"{run_dir(spark, 'frame-quarantine')}/rejected"
    )


def probe_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic key of each kept frame, from the payload's probe id."""
    return fr.frame_keys(_frames(spark, data_dir))


def frame_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept frames per event type, control frames included."""
    return fr.frame_type_counts(_frames(spark, data_dir))


def record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows serialised as keyed JSON records under the feed's names."""
    return rec.record_encode(read_table(spark, data_dir, "probe_results"))


def json_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose every field has its declared JSON kind, decoded."""
    return rec.decode_strict(_records(spark, data_dir))


def json_decode_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records decoded without ever failing; bad fields become NULL."""
    return rec.decode_tolerant(_records(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records tolerant decoding skips, with the reason, written to a quarantine table."""
    return quarantine(
        rec.rejected_records(_records(spark, data_dir)), f"{run_dir(spark, 'record-quarantine')}/rejected"
    )


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key differs from the probe id in their value."""
    return rec.key_payload_mismatch(_records(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, keys and the busiest key per topic partition."""
    return rec.partition_load(_records(spark, data_dir))


def record_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each record's result time to its topic time."""
    return rec.record_event_lag(_records(spark, data_dir))


def rejected_record_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped records per topic partition and reason."""
    return rec.rejected_record_reasons(_records(spark, data_dir))


def ping_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly jitter per probe and destination, from the single packets of each ping."""
    return payload.ping_jitter(_records(spark, data_dir))


def service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability and response time of DNS, HTTP and NTP servers."""
    return payload.service_quality(_records(spark, data_dir))


def certificate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """TLS certificates each destination showed, when and to how many probes."""
    return payload.certificate_sightings(_records(spark, data_dir))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload field by measurement type and kind of value, and whether the raw layer keeps it."""
    return payload.payload_fields(_records(spark, data_dir))


def traceroute_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per packet sent to each hop of a traceroute."""
    return payload.traceroute_packets(_records(spark, data_dir))
