"""Query plan helpers for skew handling and fault tolerance on large clusters."""
