"""Reports on spending, credit and fraud, computed from the standardized datasets."""
