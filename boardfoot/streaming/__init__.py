"""Structured Streaming writes to lakehouse tables. Each query processes the available files, stops, and can resume."""
