"""Raw ingestion: load sheets from the drop folder into raw tables with full version history and an audit trail."""
