"""DataFrame-to-DataFrame operators of the model: unnesting, merging,
validation, rollups, spatial matching and ordering helpers."""
