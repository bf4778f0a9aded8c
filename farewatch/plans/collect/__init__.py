"""The collector: selects uploaded PDF captures, fetches each one once, and reports ingestion lag."""
