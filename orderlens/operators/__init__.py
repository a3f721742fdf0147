"""DataFrame-to-DataFrame operators: cleaning, quality, features, metrics,
insights, rollups and sampling."""
