"""DataFrame-to-DataFrame operators: image checks, dedup, global positions and batches,
shuffles and schedules, label checks, latent-vector lookups and arithmetic, contact sheets."""
