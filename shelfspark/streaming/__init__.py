"""Incremental processing: streaming low-stock checks, daily revenue kept up to date as
lines arrive, continuous anomaly alerts, and the versioned current-stock table."""
