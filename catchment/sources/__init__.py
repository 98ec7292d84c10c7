"""Raw tables, HTML pages, CSV staging, snapshots and catalog tables."""
