"""Readers and writers for topics, lakes, snapshots, SQL databases and operational state."""
