"""DataFrame-to-DataFrame building blocks that the jobs in `castgauge.plans` are made of."""
