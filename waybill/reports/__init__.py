"""Reports on carriers, lanes, warehouses, billing and customers."""
