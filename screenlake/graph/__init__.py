"""Graph algorithms for the collaboration network.

Iterations are materialized to shared storage, so losing an executor costs at most one step.
"""
