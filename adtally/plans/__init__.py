"""Multi-step pipelines that a scheduler runs as a single job."""
