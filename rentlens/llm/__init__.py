"""Training-data preparation: deduplication, filtering, scans, tokens and packing."""
