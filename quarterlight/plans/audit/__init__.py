"""Audits of data that the core tables silently drop or deduplicate, and of issues that distort features and labels."""
