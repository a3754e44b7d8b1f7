"""Readers and writers: stored tables, the tick topic, the quote service,
the relay store the dashboard reads, and an HTTP sink."""
