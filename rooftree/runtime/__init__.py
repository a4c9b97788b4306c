"""What every job needs from its surroundings: the session, its limits, and shared scratch space."""
