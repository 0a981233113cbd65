"""Vector operations: exact and approximate nearest neighbour search, clustering and projection.

Spark partitions and shuffles the vectors; NumPy performs the matrix multiplication within each task.
"""
