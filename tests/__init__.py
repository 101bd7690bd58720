"""Tests for gatekit. All names, addresses and orders in the test data are synthetic."""
