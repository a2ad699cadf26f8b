"""Writers for alerts, work orders, rollups and search-index documents."""
