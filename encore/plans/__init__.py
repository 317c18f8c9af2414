"""Multi-step pipelines for training, scoring, ingestion, table maintenance and reporting."""
