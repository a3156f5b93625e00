"""Pure DataFrame transformations: DataFrames in, a DataFrame out, nothing written."""
