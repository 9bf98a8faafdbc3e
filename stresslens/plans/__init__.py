"""DataFrame plans of the stress-scoring jobs, one module per stage."""
