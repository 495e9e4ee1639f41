"""Customer and product master data: unique keys, version histories and duplicate detection."""
