"""Row-level validation rules, the batch quality gate, quarantine and checks on stored tables."""
