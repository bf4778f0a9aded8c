"""Readers and writers for input tables, raw file directories and the tables that jobs persist."""
