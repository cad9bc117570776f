"""Column-level building blocks: line splitting, typing, keys and notifications."""
