"""Output folders, named files and intermediate results on the cluster's shared storage."""
