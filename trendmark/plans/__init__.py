"""Jobs that combine operators with writes: feed syncs, backfills and refreshes."""
