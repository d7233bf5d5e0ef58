"""Multi-step batch jobs that read sources, apply operators and models, and write tables."""
