"""Structured Streaming jobs: the trip tracker, gap trips on streams and stream sinks."""
