"""Jobs that maintain the control table and its source schemas."""
