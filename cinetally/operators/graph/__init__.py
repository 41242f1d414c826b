"""Graph algorithms.

An edge list has the columns ``src, dst``. Edges are directed, and duplicates and self-loops are
allowed. A row with a null ``dst`` declares a node without adding an edge.
"""
