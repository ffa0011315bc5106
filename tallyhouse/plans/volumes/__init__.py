"""Row-count monitoring: detect drops, spikes and staleness in warehouse tables."""
