"""Models trained on the monthly time series: forecasting, risk, rent imputation and market segmentation."""
