"""Input readers and output storage. Inputs and stored results are never overwritten or deleted."""
