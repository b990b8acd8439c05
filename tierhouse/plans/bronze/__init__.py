"""Jobs that ingest source deliveries into the bronze layer and report on them."""
