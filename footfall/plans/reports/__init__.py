"""Reports on users and pages. Users are identified by an exact match on a non-null email."""
