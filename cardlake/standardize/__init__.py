"""Jobs that standardize the raw zone into accepted rows, quarantined rows and a count summary per entity and date."""
