"""Ingestion from the provider to staging: plan fetches, then land, profile and load the files."""
