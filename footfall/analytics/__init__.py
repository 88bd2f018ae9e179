"""Analytics queries that transform event DataFrames into result DataFrames.

Inputs are valid events as returned by :mod:`footfall.sources`: every row has a non-null ``ts``.
"""
