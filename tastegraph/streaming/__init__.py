"""Structured Streaming jobs that keep tables up to date. Each can be safely stopped and restarted at any point."""
