"""Readers for raw files, dumps, change logs, JSON spools, JDBC tables and paged REST APIs."""
