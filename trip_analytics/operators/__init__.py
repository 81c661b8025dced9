"""DataFrame transformations for every layer and report."""
