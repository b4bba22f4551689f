"""Readers and writers for input tables, landing zones, stored tables and external services."""
