"""DataFrame -> DataFrame transformations, grouped by subject."""
