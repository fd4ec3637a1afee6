"""Jobs that ingest landed files and fetched web pages."""
