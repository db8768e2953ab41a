"""Reports on stored results and their review tasks."""
