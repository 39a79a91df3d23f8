"""Readers and writers: stored tables, landed records, stores that accept
appends, and the tweet CSV export."""
