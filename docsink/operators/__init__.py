"""DataFrame transformations for encoding, batching, merging and comparing."""
