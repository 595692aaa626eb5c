"""DataFrame-to-DataFrame steps: metrics, reports, text features, labels, quality."""
