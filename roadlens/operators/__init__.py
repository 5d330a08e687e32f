"""DataFrame-to-DataFrame operators: parse, dimensions, nearest location, enrichment, report."""
