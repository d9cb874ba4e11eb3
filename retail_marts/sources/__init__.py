"""Reading raw replicated tables and writing stored tables."""
