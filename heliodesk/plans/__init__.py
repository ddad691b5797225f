"""Plans: the report and the jobs built on it."""
