"""DataFrame-to-DataFrame operators of the basket analytics library."""
