"""Sinks: text folders, rolling and bucketed files, keyed tables, JDBC and log topics."""
