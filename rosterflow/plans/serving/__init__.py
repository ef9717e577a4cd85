"""Serving table maintenance: migrations, rebuilds, reconciliation and version history."""
