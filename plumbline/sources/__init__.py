"""Readers and writers: landing-zone tables, CSV files, report documents, keyed logs."""
