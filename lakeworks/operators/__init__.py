"""DataFrame-to-DataFrame operators that Spark does not ship as one call:
profiling and key checks, merges, quality rules, change capture, versioned
history, file layout and governed views."""
