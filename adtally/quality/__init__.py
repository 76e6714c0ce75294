"""Data quality checks, cleaning rules and constraints for the four core tables."""
