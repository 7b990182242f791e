"""Readers: stored tables, inline rows, text and CSV files, JDBC, Kafka and streams."""
