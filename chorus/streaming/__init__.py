"""Structured Streaming jobs over landed comment records: durable ingestion
into the comment store and a live hourly topic trend."""
