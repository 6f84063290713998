"""Feed frames: text frames ``[event_type, payload]`` as the live feed sends them.

A frame is kept when its text is one strict JSON array of exactly two
elements whose second element is an object.  The event type is never used to
filter, so control frames with object payloads travel on with the results.
The key of a kept frame is the payload's probe id as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions.jsontext import (
    is_array,
    is_json_null,
    is_object,
    keep_rows,
    kind,
    member,
    with_strict_json,
)

# Reasons a frame is rejected, as written to the quarantine output.
NOT_JSON = "not_json"
NOT_PAIR = "not_pair"
PAYLOAD_NOT_OBJECT = "payload_not_object"

# Keys used when the payload has no probe id, or holds a JSON null there.
ABSENT_KEY = "unknown"
NULL_KEY = "None"

# A pair whose first element is text or another single value; the group is the second one.
_PAIR = r'(?s)^\s*\[\s*(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\s,\[\]{}"]+)\s*,\s*(\{.*\})\s*\]\s*$'


def classify_frames(frames: DataFrame) -> DataFrame:
    """Frames with event type, payload (VARIANT, ``_payload``) and a rejection reason.

    The reason is NULL for kept frames.  The parse and the payload are staged
    as columns so each frame is parsed once.
    """
    p = with_strict_json(frames, F.col("frame"), "_root")
    root = F.col("_root")
    p = p.withColumn("_payload", F.variant_get(root, "$[1]", "variant"))
    payload = F.col("_payload")
    pair = is_array(root) & payload.isNotNull() & F.variant_get(root, "$[2]", "variant").isNull()
    reason = (
        F.when(root.isNull(), F.lit(NOT_JSON))
        .when(~pair, F.lit(NOT_PAIR))
        .when(~is_object(payload), F.lit(PAYLOAD_NOT_OBJECT))
    )
    return p.select(
        "*",
        F.try_variant_get(root, "$[0]", "string").alias("event_type"),
        reason.alias("reason"),
    ).drop("_root")


def _kept(frames: DataFrame, columns: list[Column]) -> DataFrame:
    c = classify_frames(frames)
    return keep_rows(c, F.col("reason").isNull(), columns)


def payload_text() -> Column:
    """The payload of a kept frame as it was sent, so that even the longest numbers keep their digits.

    Only after an event type that is a list or an object is the parsed payload written anew.
    """
    sent = F.regexp_extract("frame", _PAIR, 1)
    return F.when(sent != "", sent).otherwise(F.to_json("_payload"))


def envelope_unwrap(frames: DataFrame) -> DataFrame:
    """Kept frames split into (frame_seq, event_type, payload JSON text)."""
    return _kept(
        frames,
        [F.col("frame_seq"), F.col("event_type"), payload_text().alias("payload")],
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames that unwrapping drops, with the reason (quarantine output)."""
    c = classify_frames(frames)
    return keep_rows(c, F.col("reason").isNotNull(), [F.col("frame_seq"), F.col("reason")])


def probe_key(payload: Column, text: Column) -> Column:
    """Topic key of a payload: its prb_id as text, 'None' for JSON null, 'unknown' if absent.

    The member name is matched exactly (case-sensitive).  An integer id keeps
    every digit; one too long for a parsed number is read from the payload's ``text``.
    """
    prb = member(payload, "prb_id")
    digits = F.regexp_extract(F.get_json_object(text, "$.prb_id"), "^-?[0-9]+$", 0)
    return (
        F.when(prb.isNull(), F.lit(ABSENT_KEY))
        .when(is_json_null(prb), F.lit(NULL_KEY))
        .when((kind(prb) == "DOUBLE") & (digits != ""), digits)
        .otherwise(F.try_variant_get(prb, "$", "string"))
    )


def keyed_frames(frames: DataFrame) -> DataFrame:
    """Kept frames as keyed records: (frame_seq, received_at, event_type, key, value)."""
    return _kept(
        frames,
        [
            F.col("frame_seq"),
            F.col("received_at"),
            F.col("event_type"),
            probe_key(F.col("_payload"), payload_text()).alias("key"),
            payload_text().alias("value"),
        ],
    )


def frame_keys(frames: DataFrame) -> DataFrame:
    """(frame_seq, key) for every kept frame."""
    return keyed_frames(frames).select("frame_seq", "key")


def frame_type_counts(frames: DataFrame) -> DataFrame:
    """Kept frames per event type, repeated frames included."""
    return (
        envelope_unwrap(frames)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("frames"))
    )
