$raw_rents
