"""Jobs that read and write the lake: ingestion, gold, products, layouts."""
