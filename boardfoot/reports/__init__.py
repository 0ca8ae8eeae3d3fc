"""Read-only reports. Each takes a refreshed lakehouse or a directory of raw feeds, and returns a DataFrame.

Unless documented otherwise, reports count every valid order line (including all versions and duplicates), use
exact string matching, and show rows with an unmatched ID under a null name.
"""
