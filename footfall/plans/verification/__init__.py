"""Jobs that validate a release or a migration by comparing tables."""
