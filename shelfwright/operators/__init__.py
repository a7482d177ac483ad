"""Domain-independent DataFrame operators. None of them shuffles all of a hot key's rows to a single task."""
