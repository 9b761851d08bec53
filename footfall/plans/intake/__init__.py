"""Jobs that validate, import and archive incoming files."""
