"""Ingestion of the two raw feeds, CSV exports and polled JSON pages, into the track tables."""
