"""Test helpers: small table exports and plain Python reference implementations of the jobs."""
