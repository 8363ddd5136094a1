"""Streaming jobs over the landing zone.

Corrections arrive months after the original rows, so no watermark could safely evict state. The flows that load
the lake keep their state in its tables instead of the state store: each micro-batch is merged in a single
idempotent commit, and late-arriving rows are never dropped.
"""
