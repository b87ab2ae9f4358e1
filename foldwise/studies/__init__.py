"""Model diagnostics beyond a single test score: feature importance and learning curves."""
