"""Graph algorithms on (src, dst) edge DataFrames, implemented with joins and aggregations."""
