"""Data sources and sinks: raw feeds, the ERP price list, and lakehouse tables."""
