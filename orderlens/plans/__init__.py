"""Jobs and ready-to-run analyses composed from the operators."""
