"""DataFrame transformations. None of them writes output tables."""
