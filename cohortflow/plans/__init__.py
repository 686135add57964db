"""Query plans: the report stages, the report, and the jobs around it."""
