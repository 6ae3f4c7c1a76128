"""Build labels, action rates and the feature table from raw sessions and hits."""
