"""DataFrame-to-DataFrame operators: parsing, flattening, keys, readings, rollups, alerts."""
