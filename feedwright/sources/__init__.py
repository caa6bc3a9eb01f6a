"""Reading source tables; writing work tables, keyed targets and export files."""
