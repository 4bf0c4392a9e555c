"""Batch jobs that write their outputs: dispatch, ingest, repairs and end-to-end pipeline runs."""
