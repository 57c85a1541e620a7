"""Result storage: working directories, atomic publishing and batch-updated tables."""
