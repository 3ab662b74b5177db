SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup
