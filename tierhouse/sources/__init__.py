"""Read sources configured in the control table, inspect landing zones, and write source files."""
