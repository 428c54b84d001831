"""Data quality: profiling, validation rules and the cleaning audit log for all inputs."""
