"""Jobs that build the finance reports and run the bronze-to-gold workflow."""
