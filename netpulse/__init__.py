"""netpulse: Spark-native layered analytics for internet ping measurements.

Raw feed frames become keyed topic records, records become a 23-column raw
(bronze) table, ping rows become a cleaned silver table, and silver rolls up
into an hourly network-quality fact with probe, destination and datetime
dimensions.  Every transform is a DataFrame -> DataFrame function built from
Spark's own expressions, so the same code runs in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"
