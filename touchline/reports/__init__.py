"""Standard analyst reports built on the marts."""
