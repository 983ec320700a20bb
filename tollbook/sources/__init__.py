"""Access log sources: databases, files and raw collector lines."""
