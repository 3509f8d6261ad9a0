"""DataFrame transformations: cleaning, gold aggregates, reports, sketches and merges."""
