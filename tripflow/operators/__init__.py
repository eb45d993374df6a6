"""Batch and stream operators over readings, trips and trip reports."""
