"""Incremental jobs: deduplicating and decoding as data arrives, and a fingerprint index
merged one day at a time. Each keeps its progress in the shared checkpoint folder, so a stopped
job resumes where it left off without emitting anything twice."""
