"""Table publishing, documentation and tags."""
