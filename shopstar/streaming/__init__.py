"""Structured Streaming jobs that keep staging and the warehouse current as files land."""
