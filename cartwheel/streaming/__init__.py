"""Structured Streaming versions of the record jobs.

User-record files are read as a file stream under the declared schema; the
catalog and taxonomy are static dimensions.  Every job keeps its progress in
a checkpoint folder, so a stop and restart neither loses nor repeats input.
"""
