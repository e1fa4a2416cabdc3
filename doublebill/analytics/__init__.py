"""Analytics on ratings and co-ratings. Every function takes DataFrames and returns a DataFrame."""
