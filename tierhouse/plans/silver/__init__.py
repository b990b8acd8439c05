"""Jobs that cleanse and merge the feeds and track their change history."""
