"""Models on the standardized data: fraud scoring, income imputation, segmentation, anomaly detection, rule mining."""
