"""DataFrame operators: row transforms, manifests, and skew-tolerant building blocks."""
