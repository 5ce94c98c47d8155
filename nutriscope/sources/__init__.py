"""Schemas, readers and writers.

schemas    explicit schemas of the raw extracts, lookup and indicator tables
files      Parquet / CSV / JSON readers and writers of data folders
jdbc       partitioned reads from and writes to relational databases
versioned  tables replaced only when a write succeeds (immutable versions + log)
"""
