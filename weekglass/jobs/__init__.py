"""Jobs that run operators and write their results to a target directory. Every job is safe to rerun."""
