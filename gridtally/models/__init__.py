"""Models fitted to points, cells and transactions."""
