"""Bronze ingestion: plan loads, classify responses, land batches and track the outcome of every id."""
