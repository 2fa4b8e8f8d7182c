"""DataFrame-to-DataFrame building blocks of the link-graph jobs."""
