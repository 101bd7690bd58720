"""The model layer built on staging, and its data tests."""
