"""End-to-end jobs from landing to stored, validated tables. Each is safe to rerun after an interruption."""
