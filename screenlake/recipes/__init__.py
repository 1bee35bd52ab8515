"""Short example queries that each demonstrate a single operation.

Run them as they are, or copy one as the starting point for a new analysis.
"""
