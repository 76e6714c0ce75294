"""Ingestion of CSV files into typed tables."""
