"""Models trained on the archive: prediction, stop types, route shapes and outlier detection."""
