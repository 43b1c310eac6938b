"""Reading feeds and table exports, and publishing tables."""
