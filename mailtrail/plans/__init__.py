"""Jobs composed from the operators: ingest, enrichment, export and the daily run."""
