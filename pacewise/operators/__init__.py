"""DataFrame-to-DataFrame steps of the pacing jobs."""
