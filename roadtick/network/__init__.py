"""Graph algorithms for the road network, implemented as iterative joins and aggregations."""
