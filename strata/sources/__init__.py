"""Readers for landed data: files, lines of landed files, topic records, API pages, JDBC tables."""
