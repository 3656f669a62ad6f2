"""Readers: the table folder, the device topic, the archive, users over JDBC."""
