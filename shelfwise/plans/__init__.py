"""Jobs: layers, reports, history, quality, builds and daily loads over raw feed tables."""
