"""DataFrame-to-DataFrame analysis operators over the observation table."""
