"""Statistical models over the silver datasets, fitted by distributed aggregation."""
