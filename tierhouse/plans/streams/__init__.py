"""Jobs that process the feeds as file streams."""
