"""Multi-step operators built from DataFrame operations."""
