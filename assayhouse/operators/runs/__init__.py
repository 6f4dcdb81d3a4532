"""The dataset registry, run requests, run state and tags."""
