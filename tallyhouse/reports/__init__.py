"""Business logic that transforms input DataFrames into report DataFrames."""
