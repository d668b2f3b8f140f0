"""Column expressions that serialize typed values to CSV text and bytes."""
