"""DataFrame-to-DataFrame operators of the sync pipeline."""
