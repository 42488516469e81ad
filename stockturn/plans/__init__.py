"""Jobs that update a warehouse by chaining operators and publishing the result as one version."""
