"""Path utilities, shared scratch storage and incrementally updated tables."""
