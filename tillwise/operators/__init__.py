"""DataFrame-to-DataFrame operators: cleaning, features, series, scoring, reports."""
