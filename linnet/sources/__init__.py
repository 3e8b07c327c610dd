"""Readers and writers: declared schemas for the raw tables and text layouts of results."""
