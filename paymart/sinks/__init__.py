"""Writers: snapshots, the enriched fact table, published marts and the quarantine."""
