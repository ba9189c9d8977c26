"""Multi-step pipelines that read from and write to directories."""
