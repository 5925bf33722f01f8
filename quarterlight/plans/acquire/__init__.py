"""Data acquisition: plan API requests, send them, and save the vendor's responses."""
