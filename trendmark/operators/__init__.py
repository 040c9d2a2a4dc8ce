"""DataFrame-to-DataFrame operators: feeds, sync, series, goals, trends and reports."""
