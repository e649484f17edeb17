"""DataFrame operators: the fact build, data quality, exploration, forecasting,
delay risk, segmentation and pattern mining."""
