SELECT * FROM vendor_master WHERE landed_at = (SELECT max(landed_at) FROM vendor_master)
