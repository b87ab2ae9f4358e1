"""Training loops that fit many models in each pass over a sharded table."""
