"""Jobs for versioned tables: history, time travel, restore, clone and maintenance."""
