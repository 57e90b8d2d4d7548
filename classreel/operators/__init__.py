"""DataFrame transformations that implement business logic, independent of storage paths."""
