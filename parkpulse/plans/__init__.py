"""Table writers, refresh plans and the named jobs."""
