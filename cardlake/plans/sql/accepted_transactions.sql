SELECT * EXCLUDE (accepted, dq_errors) FROM projected_transactions WHERE accepted
