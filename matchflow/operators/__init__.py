"""DataFrame-to-DataFrame operators of the loader: validation, flattening and table sinks."""
