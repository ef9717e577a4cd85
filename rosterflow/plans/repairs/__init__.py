"""Repair the issues found by audits at each pipeline stage: producer, consumer and table."""
