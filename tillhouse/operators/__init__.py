"""DataFrame-to-DataFrame transformations that never read or write warehouse tables."""
