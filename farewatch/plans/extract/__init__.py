"""Extract offers and errors from captured pages, and report on gaps in extraction coverage."""
