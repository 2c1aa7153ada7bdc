"""Column-level functions: identifier handling and text normal forms."""
