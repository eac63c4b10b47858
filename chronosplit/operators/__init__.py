"""DataFrame-to-DataFrame operators of the race-timing domain."""
