"""Jobs that build, update and repair the per-user history."""
