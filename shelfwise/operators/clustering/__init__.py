"""Density-based, hierarchical, centroid-based and mixture-model clustering."""
