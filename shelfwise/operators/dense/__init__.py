"""Spatial partitioning and neighbour search for dense vectors stored as ``id, vector`` rows."""
