"""Multi-step jobs that write to the warehouse."""
