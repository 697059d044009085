"""Sinks: yearly JSON array files and a year-partitioned report table."""
