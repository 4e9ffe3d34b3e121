"""Streaming versions of the ingestion, model-input and capacity jobs."""
