"""Price forecast jobs, and reports on their inputs."""
