"""Multi-step jobs that write their outputs to a directory and return the primary result."""
