"""Jobs for data loading, the catalogue, integrity checks, recommendations and clustering."""
