"""Continuous ingest of delivered files and continuously updated reports.

Delivered files land in a folder as one Parquet file of line records each
(file_name, line_no, file_modified, line), with the file's arrival time as its
modification time.  Spark's file source picks files up oldest first; every
query keeps its progress in a checkpoint folder on shared storage, so a stopped
or failed query resumes where it left off without losing or repeating a line.
"""
