"""Storage for job output: the warehouse and the shared scratch folder."""
