"""Near-duplicate document clustering with a MinHash LSH forest. The entry point is `classes`."""
