"""Pipeline jobs that read their input, run operators and publish their outputs to a workspace."""
