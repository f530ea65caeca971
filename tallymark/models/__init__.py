"""Models trained on topic traffic: feed kinds, clusters, templates, volume and batch duration."""
