"""Point-in-time dataset: company features available after each report, labelled with the forward return."""
