"""Feed ingestion and table storage for files, the catalog and relational databases."""
