"""Batch jobs that write data: ingestion, reference sync, text export loading, the quality-gated build and daily run."""
