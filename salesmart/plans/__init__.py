"""Jobs: warehouse builds, staging of days, backfills and the named queries."""
