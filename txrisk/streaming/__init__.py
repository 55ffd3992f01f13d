"""Structured Streaming jobs: de-duplication, velocity features, scoring and monitoring
of the payment and scorer streams, with checkpoints so a stopped job resumes."""
