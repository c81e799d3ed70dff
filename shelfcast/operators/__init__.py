"""DataFrame-in, DataFrame-out operators of the order-suggestion workload."""
