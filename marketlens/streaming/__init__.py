"""Structured Streaming jobs: live KPI tiles over order items arriving as files."""
