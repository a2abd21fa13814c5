"""Reading input tables, writing output tables, and ingesting raw result files."""
