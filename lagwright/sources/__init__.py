"""Readers for raw tables, and storage for features, models and submissions."""
