"""Domain-agnostic DataFrame operators for event data.

Events have a non-null timestamp ``ts`` and, where order matters, a unique tie-breaker ``seq``.
To avoid skew, no operator sends all of a hot key's rows to one task: they are either aggregated
before the shuffle or split into slices.
"""
