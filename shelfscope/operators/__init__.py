"""DataFrame-to-DataFrame operators over snapshots, the model and the feed."""
