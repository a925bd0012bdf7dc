"""DataFrame transformations for panel data keyed by symbol and date."""
