"""Reports on data quality, time series, climate and geography."""
