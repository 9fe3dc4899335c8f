"""Generic DataFrame transformations that take column names as arguments and are designed to handle skewed keys."""
