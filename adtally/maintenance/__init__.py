"""Apply updates, deletes and ID changes to stored tables while preserving referential integrity."""
