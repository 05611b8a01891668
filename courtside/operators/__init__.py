"""DataFrame-to-DataFrame transformations. Inputs are DataFrames, never paths."""
