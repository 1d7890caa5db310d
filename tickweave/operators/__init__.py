"""DataFrame transformations. The market signal operators support both batch and streaming inputs."""
