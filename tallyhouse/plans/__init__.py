"""End-to-end jobs. Each takes paths, runs its steps in a safe order and can be rerun."""
