"""Plans: the lazy warehouse model, the table store, ingestion, the full
build and incremental maintenance."""
