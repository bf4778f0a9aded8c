"""Ingestion pipeline: find pending captures, append to the master tables, and publish the outputs."""
