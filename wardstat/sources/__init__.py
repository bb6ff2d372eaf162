"""Readers and writers: delivered lines, typed count tables and report files."""
