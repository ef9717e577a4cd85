"""Structured Streaming jobs.

Every stream checkpoints its progress and can recover from a stop or failure at any point.
Messages may arrive days late, so no job uses a watermark that would drop them. Unbounded state is
stored in tables, and each micro-batch reads only the keys that it affects.
"""
