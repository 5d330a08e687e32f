"""Column-level functions: payload parsing, time buckets, distances, labels, markers, URLs."""
