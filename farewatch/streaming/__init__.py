"""Structured Streaming jobs. Each stores its tables and checkpoints under one root and can be restarted from it.

None uses a watermark: prints and runs can arrive weeks late, and late rows must not be dropped.
"""
