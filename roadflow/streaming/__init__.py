"""Structured Streaming jobs over the live feed of hourly sensor messages."""
