"""End-to-end jobs that orchestrate ingestion, the quality gate, loads, models and audit logging."""
