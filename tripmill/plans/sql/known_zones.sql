SELECT * FROM zone_lookup WHERE borough <> 'Unknown'
