"""Customer identity resolution: link the ids that belong to one person and build their golden record."""
