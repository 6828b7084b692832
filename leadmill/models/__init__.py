"""Jobs that train models on lead data using MLlib and DataFrame aggregations."""
