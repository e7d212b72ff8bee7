"""DataFrame transformations that do not modify the warehouse."""
