"""Incremental flows. Each run processes the data added since the previous run, then stops."""
