"""Readers for stored tables, landed sheet rows and workbook files."""
