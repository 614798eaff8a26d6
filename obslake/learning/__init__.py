"""Models trained on the hourly time series: forecasting, imputation, clustering and fault scoring."""
