"""SCD Type 2 order history: snapshots, integrity checks and lifecycle analysis."""
