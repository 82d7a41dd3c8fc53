"""DataFrame-to-DataFrame operators. Inputs are DataFrames, parameters are arguments."""
