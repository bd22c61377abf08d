"""End-to-end jobs that compose the operators, defining execution order and what is persisted."""
