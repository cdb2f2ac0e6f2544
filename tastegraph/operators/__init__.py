"""Core recommender operators. They take DataFrames and return DataFrames or models."""
