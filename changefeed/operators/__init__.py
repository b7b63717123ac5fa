"""Domain-agnostic, skew-resistant DataFrame operators. None of them sends a hot key to a single task."""
