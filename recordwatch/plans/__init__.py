"""Whole jobs over a folder of tables; each query function takes (spark, path)."""
