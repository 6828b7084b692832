"""Readers that load tables, files, spreadsheets and HTML pages into DataFrames."""
