"""Iterative algorithms on the graph of related talks.

Each iteration runs joins and aggregations and materializes the result, so query plans stay short and a lost executor
costs at most one iteration.
"""
