"""DataFrame operators: cell covers, spatial joins, window summaries,
sequences and runs, polygon union and graph components."""
