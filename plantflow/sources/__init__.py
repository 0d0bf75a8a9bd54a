"""Readers and writers: input tables, workbooks, feed files, period CSVs, history."""
