"""Column expressions: hashtags, post times, geometry and text keys."""
