"""Sinks: keyed tables, files, text, databases, topics and the console."""

__all__ = []
