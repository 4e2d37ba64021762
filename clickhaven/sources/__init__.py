"""Readers and writers: stored tables, log and action topics, change logs, JDBC, sinks."""
