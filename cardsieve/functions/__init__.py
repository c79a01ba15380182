"""Column expressions. They start no job and work on tables and streams alike."""
