"""Catalog analyses, implemented as functions that take typed tables and return a DataFrame.

``queries`` runs each analysis against a catalog directory, and ``sql`` holds the equivalent SQL.
"""
