"""DataFrame transformations that build the wide tables and their reports from the raw inputs."""
