SELECT * EXCLUDE (other_fee, source_month, tripid, place) FROM ${ranked_records} WHERE place = 1
