"""Sources and sinks: feed frames, topic records, and layer tables."""
