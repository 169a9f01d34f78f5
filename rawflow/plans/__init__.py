"""Plans: publishing tables safely and the end-to-end ingestion runs."""
