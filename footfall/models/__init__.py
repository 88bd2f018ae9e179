"""Models trained on the feeds. Features are Spark aggregates and training runs on the cluster.

A ``cutoff`` is a UTC date. Data from the start of that date onwards never influences training.
"""
