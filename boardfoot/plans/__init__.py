"""Jobs that build and validate the lakehouse tables."""
