SELECT * EXCLUDE (other_fee) FROM ${meter_records}
