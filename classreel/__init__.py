"""Spark jobs for a catalog of recorded talks that teachers assign to classes and students rate."""

__version__ = "0.1.0"
