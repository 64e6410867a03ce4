"""DataFrame operators: validation, landing, newest-row selection, rollup, summaries, checks, analytics."""
