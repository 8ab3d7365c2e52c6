"""Graph algorithms over edge tables, implemented as iterative joins and aggregations."""
