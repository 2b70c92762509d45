"""DataFrame-to-DataFrame operators of the feed, reliability and audit jobs."""
