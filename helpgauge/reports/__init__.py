"""Functions that transform events, actions or outcomes into report DataFrames."""
