"""Incrementally maintained tables, updated by scheduled batches or from a stream.

Late-arriving rows are always accepted. The state needed for this is stored as Parquet alongside each
table, and is committed atomically with the table and the job's progress.
"""
