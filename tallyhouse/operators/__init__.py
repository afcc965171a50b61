"""Domain-independent DataFrame operators. Each handles heavy data skew on a single key."""
