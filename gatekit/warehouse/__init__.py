"""Queries on the append-only warehouse: current state, changes and arrival patterns."""
