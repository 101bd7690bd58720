"""Reporting tables for the sales and customer dashboards."""
