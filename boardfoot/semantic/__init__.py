"""Semantic layer: governed dimensions and measures, defined once in YAML and queryable at any grain."""
