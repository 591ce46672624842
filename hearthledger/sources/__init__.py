"""Data sources and sinks: tables, raw deliveries, releases and scratch storage."""
