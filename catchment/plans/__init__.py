"""The study's jobs, composed from the operators."""
