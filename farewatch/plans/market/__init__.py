"""Market analytics on fares and seller competition."""
