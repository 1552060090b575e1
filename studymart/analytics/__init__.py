"""Learning behaviour analytics that run directly on the source tables."""
