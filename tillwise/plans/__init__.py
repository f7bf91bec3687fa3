"""Month-end runs, backfills and as-of extracts: jobs that write stored outputs per month."""
