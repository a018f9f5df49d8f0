"""Readers for the raw clickstream tables and their text, JDBC and document forms."""
