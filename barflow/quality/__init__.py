"""Read-only data quality audits of the requests, the feed and the stored table."""
