"""DataFrame transformations. Column names are passed as arguments, so they work with any schema."""
