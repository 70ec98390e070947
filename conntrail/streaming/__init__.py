"""Structured Streaming jobs: the batch operators applied to data as it lands.

Every job reads a folder that new Parquet files land in, records its progress
in a checkpoint folder so a restart resumes where a stop left off, and writes
idempotently: a micro-batch that is replayed after a failure overwrites
exactly what its first attempt wrote.
"""
