"""Analytics over the chart history: video time series, channel metrics and tag co-occurrence."""
