"""Readers and writers: activity CSV, topic messages, legacy logs, stored tables."""
