"""DataFrame operators of the load: dimensions, readings, star merges, keys, audit."""
