"""Data folder jobs: inventory, mirroring, run file merging and data exploration."""
