"""Readers and writers for table folders, CSV files, reports and intermediate results."""
