"""Audit logging and monitoring of pipeline runs."""
