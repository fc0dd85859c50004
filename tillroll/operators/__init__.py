"""Table operators: DataFrame to DataFrame transformations that stay distributed."""
