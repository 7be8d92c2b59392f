"""DataFrame-to-DataFrame operators: dedupe, merges, checks, ids, star schema."""
