"""Readers and writers: typed tables, text files, stored tables and JSON reports."""
