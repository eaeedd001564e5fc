SELECT * FROM corrected_tx
