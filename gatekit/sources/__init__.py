"""I/O for datasets, CSV files, versioned tables, scratch space and the catalog."""
