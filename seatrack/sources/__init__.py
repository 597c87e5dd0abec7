"""I/O for input tables, incoming CSV files and the cluster's shared scratch directory."""
